"""Which records are the same business: within a venue, and in the register of corporations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuegrid.functions.text import col_
from venuegrid.functions.tiers import tier_label, tier_rank
from venuegrid.operators.connected import connected_groups
from venuegrid.operators.rollups import usable_key

SHARED_NAME_ROWS = 10_000
"""Businesses of one name that meet the corporations of that name in one task."""


def spoken_name(c: Column | str) -> Column:
    """Lower case with single spaces, so that case and spacing do not matter; NULL if nothing is left."""
    single = F.regexp_replace(F.lower(col_(c)), r"(?U)\s+", " ")
    return F.nullif(F.trim(single), F.lit(""))


def registered_name(c: Column | str) -> Column:
    """Upper-case letters, marks and numbers only, so that punctuation does not matter; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(F.upper(col_(c)), r"[^\p{L}\p{M}\p{N}]", ""), F.lit(""))


def _within(bin_: str, value: Column) -> Column:
    """A text that is equal only for equal buildings and values."""
    return F.concat(F.length(bin_).cast("string"), F.lit(":"), F.col(bin_), value)


def venue_distinct_businesses(pairs: DataFrame) -> DataFrame:
    """Each venue's businesses once, with all records and names that belong to them.

    Records of one building are the same business if they share a source id or a name,
    also through other records.
    """
    record = F.concat("source", F.lit(":"), F.coalesce("source_id", F.lit("")))
    names = F.array_compact(F.array(spoken_name("name"), spoken_name("dba_name")))
    rows = pairs.where(usable_key("bin")).select(
        "bin", "source", record.alias("record"), F.explode_outer(names).alias("name"), tier_rank("fit_category").alias("rank")
    )
    rows = rows.distinct().withColumns({"node": _within("bin", F.col("record")), "token": _within("bin", F.col("name"))})
    groups = connected_groups(rows, "node", "token")
    merged = rows.join(groups, "node").groupBy("bin", "group").agg(
        F.array_sort(F.collect_set("record")).alias("records"),
        F.array_sort(F.collect_set("name")).alias("names"),
        F.count_distinct("source").alias("source_count"),
        F.min("rank").alias("rank"),
    )
    return merged.select(
        "bin", F.get("records", 0).alias("record"), "records", "names", "source_count", tier_label("rank").alias("bestFitCategory")
    )


def business_legal_entities(businesses: DataFrame, corporations: DataFrame, shared_rows: int = SHARED_NAME_ROWS) -> DataFrame:
    """Businesses and the active corporations that carry their name or trade name.

    A name that more than ``shared_rows`` businesses have is split: its businesses are
    dealt over several parts, and its corporations go to each of them.
    """
    keys = F.array(*[F.struct(registered_name(c).alias("key"), F.lit(c).alias("matched_on")) for c in ("name", "dba_name")])
    named = businesses.select("source", "source_id", F.inline(keys)).where("key is not null")
    named = named.groupBy("source", "source_id", "key").agg(F.max("matched_on").alias("matched_on"))
    common = named.groupBy("key").count().where(F.col("count") > shared_rows)
    # At most one row for every ``shared_rows`` businesses.
    common = F.broadcast(common.select("key", F.ceil(F.col("count") / shared_rows).alias("parts")))
    parts = F.coalesce("parts", F.lit(1).cast("long"))
    named = named.join(common, "key", "left").withColumn("part", F.pmod(F.xxhash64("source", "source_id"), parts)).drop("parts")
    register = corporations.select(
        registered_name("entity_name").alias("key"), "dos_id", "entity_name", "entity_type", "county", "initial_filing_date"
    )
    register = register.join(common, "key", "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return named.join(register, ["key", "part"]).select(
        "source", "source_id", "dos_id", "matched_on", "entity_name", "entity_type", "county", "initial_filing_date"
    )
