"""Per-building venue choices: business lists, best tier, primary subcategory, name.

Everything a venue document needs from its businesses comes from one
``groupBy(bin)`` over the containment pairs: the ordered business list, the
best tier rank and the best business name. The primary subcategory is then
read off the list with array functions, so no second shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuegrid.functions.text import borough_of, clean_text
from venuegrid.functions.tiers import tier_label, tier_rank
from venuegrid.operators.rollups import usable_key

# Fields of a listed business, in document order, with the pair column each
# comes from. Lists are sorted by tier rank, then sourceId, then these fields.
ENTRY_FIELDS = (
    ("name", "name"),
    ("dbaName", "dba_name"),
    ("subcategory", "subcategory"),
    ("fitCategory", "fit_category"),
    ("website", "website"),
    ("phone", "phone"),
    ("addressStreet", "address_street"),
    ("addressCity", "address_city"),
    ("sourceId", "source_id"),
)

_SORT_FIELDS = ["sourceId"] + [out for out, _ in ENTRY_FIELDS if out != "sourceId"]


def _sort_entry() -> Column:
    src = dict(ENTRY_FIELDS)
    return F.struct(
        tier_rank("fit_category").alias("rank"),
        *[F.col(src[f]).alias(f) for f in _SORT_FIELDS],
    )


def _document_entry(e: Column) -> Column:
    return F.struct(*[e[out].alias(out) for out, _ in ENTRY_FIELDS])


def _primary_of(entries: Column, best_rank: Column) -> Column:
    """Most frequent non-empty subcategory among entries at ``best_rank``.

    Ties go to the lowest text: subcategories are sorted ascending and a later
    run replaces the leader only with a strictly higher count.
    """
    subs = F.array_sort(
        F.transform(
            F.filter(
                entries,
                lambda e: (e["rank"] == best_rank)
                & e["subcategory"].isNotNull()
                & (e["subcategory"] != F.lit("")),
            ),
            lambda e: e["subcategory"],
        )
    )
    init = F.struct(
        F.lit(None).cast("string").alias("cur"), F.lit(0).alias("n"),
        F.lit(None).cast("string").alias("best"), F.lit(0).alias("best_n"),
    )

    def step(acc: Column, s: Column) -> Column:
        n = F.when(acc["cur"] == s, acc["n"] + 1).otherwise(F.lit(1))
        better = n > acc["best_n"]
        return F.struct(
            s.alias("cur"),
            n.alias("n"),
            F.when(better, s).otherwise(acc["best"]).alias("best"),
            F.when(better, n).otherwise(acc["best_n"]).alias("best_n"),
        )

    return F.aggregate(subs, init, step)["best"]


def venue_summary(pairs: DataFrame) -> DataFrame:
    """Per usable bin: sorted entries, list length, best rank, tier, primary, best name.

    Columns: bin, businessCount, containedBusinesses, best_rank, bestFitCategory,
    primarySubcategory, best_business_name.
    """
    cn = clean_text("name")
    per_bin = pairs.where(usable_key("bin")).groupBy("bin").agg(
        F.array_sort(F.collect_list(_sort_entry())).alias("__entries"),
        F.min(tier_rank("fit_category")).alias("best_rank"),
        F.min(F.when(cn.isNotNull(), F.struct(tier_rank("fit_category"), F.col("source_id"), cn.alias("cn")))).alias(
            "__best_name"
        ),
    )
    return per_bin.select(
        "bin",
        F.size("__entries").cast("long").alias("businessCount"),
        F.transform("__entries", _document_entry).alias("containedBusinesses"),
        "best_rank",
        tier_label("best_rank").alias("bestFitCategory"),
        _primary_of(F.col("__entries"), F.col("best_rank")).alias("primarySubcategory"),
        F.col("__best_name.cn").alias("best_business_name"),
    )


def venue_business_lists(pairs: DataFrame) -> DataFrame:
    return venue_summary(pairs).select("bin", "businessCount", "containedBusinesses")


def building_best_tier(pairs: DataFrame) -> DataFrame:
    """Best (smallest) tier rank per bin, with its label (NULL for rank 99)."""
    per_bin = pairs.where(usable_key("bin")).groupBy("bin").agg(
        F.min(tier_rank("fit_category")).alias("best_rank")
    )
    return per_bin.select("bin", "best_rank", tier_label("best_rank").alias("bestFitCategory"))


def building_primary_subcategory(pairs: DataFrame) -> DataFrame:
    """Most frequent subcategory within each bin's best tier.

    Counted with two partial aggregations (per bin, rank and subcategory, then
    per bin), so no list of businesses is materialised.
    """
    sub = F.col("subcategory")
    counted = (
        pairs.where(usable_key("bin"))
        .groupBy("bin", tier_rank("fit_category").alias("rank"), sub)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    empty = sub.isNull() | (sub == F.lit(""))
    best = counted.groupBy("bin").agg(
        F.min(F.struct(F.col("rank"), empty.alias("empty"), (-F.col("n")).alias("neg_n"), sub.alias("sub"))).alias(
            "m"
        )
    )
    return best.select("bin", F.when(~F.col("m.empty"), F.col("m.sub")).alias("primarySubcategory"))


def display_name(name: Column | str, best_business_name: Column | str, bin_: Column | str) -> Column:
    """Cleaned building name, else best business name, else 'BIN <bin>', else 'Unknown Building'."""
    b = F.col(bin_) if isinstance(bin_, str) else bin_
    return F.coalesce(
        clean_text(name),
        F.col(best_business_name) if isinstance(best_business_name, str) else best_business_name,
        F.when(b.isNotNull() & (b != F.lit("")), F.concat(F.lit("BIN "), b)),
        F.lit("Unknown Building"),
    )


def name_origin(name: Column | str, best_business_name: Column | str, bin_: Column | str) -> Column:
    """Which step of ``display_name`` produced the name."""
    b = F.col(bin_) if isinstance(bin_, str) else bin_
    best = F.col(best_business_name) if isinstance(best_business_name, str) else best_business_name
    return (
        F.when(clean_text(name).isNotNull(), F.lit("building"))
        .when(best.isNotNull(), F.lit("business"))
        .when(b.isNotNull() & (b != F.lit("")), F.lit("bin_label"))
        .otherwise(F.lit("unknown"))
    )


VENUE_DOCUMENT_COLUMNS = (
    "name", "bin", "bbl", "borough", "city", "state", "latitude", "longitude",
    "constructionYear", "heightRoof", "groundElevation", "shapeArea", "isLandmark",
    "isIndividualLandmark", "historicDistrict", "stylePrimary", "architectBuilder",
    "materialPrimary", "originalUse", "landmarkEntryCount", "hasSbsBusiness",
    "sbsBusinessCount", "sbsBusinessNames", "sbsCertificationTypes", "primarySubcategory",
    "bestFitCategory", "businessCount", "containedBusinesses",
)


def venue_documents(buildings: DataFrame, summary: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One document per enriched building row, joined to its bin's summary; building columns in ``keep`` come first."""
    d = buildings.join(summary, "bin", "left")
    return d.select(
        *keep,
        display_name("name", "best_business_name", "bin").alias("name"),
        "bin",
        F.col("base_bbl").alias("bbl"),
        borough_of("base_bbl").alias("borough"),
        F.lit("New York").alias("city"),
        F.lit("NY").alias("state"),
        F.col("centroid.y").alias("latitude"),
        F.col("centroid.x").alias("longitude"),
        clean_text("construction_year").alias("constructionYear"),
        F.col("height_roof").alias("heightRoof"),
        F.col("ground_elevation").alias("groundElevation"),
        F.col("shape_area").alias("shapeArea"),
        F.col("is_landmark").alias("isLandmark"),
        F.col("is_individual_landmark").alias("isIndividualLandmark"),
        clean_text("historic_districts").alias("historicDistrict"),
        clean_text("landmark_styles").alias("stylePrimary"),
        clean_text("landmark_architects").alias("architectBuilder"),
        clean_text("landmark_materials").alias("materialPrimary"),
        clean_text("landmark_original_uses").alias("originalUse"),
        F.col("landmark_entry_count").alias("landmarkEntryCount"),
        F.col("has_sbs_business").alias("hasSbsBusiness"),
        F.col("sbs_business_count").alias("sbsBusinessCount"),
        clean_text("sbs_business_names").alias("sbsBusinessNames"),
        clean_text("sbs_certification_types").alias("sbsCertificationTypes"),
        "primarySubcategory",
        "bestFitCategory",
        F.coalesce(F.col("businessCount"), F.lit(0).cast("long")).alias("businessCount"),
        F.coalesce(
            F.col("containedBusinesses"),
            F.array().cast(summary.schema["containedBusinesses"].dataType),
        ).alias("containedBusinesses"),
    )
