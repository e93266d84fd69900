"""Document fingerprints: a Merkle tree over sections, paragraphs and phrases.

A blank line ends a section and a line break a paragraph. A paragraph's node is
the SHA-256 of its text, a section's that of its paragraphs' nodes, and the
root that of the sections' nodes, so two texts are equal if their roots are.
Differing branches lead to the edited paragraphs, and the phrases under the
paragraphs, kept as 64-bit hashes, tell how much two texts share. All of it is
column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuegrid.llm.frames import table

PHRASE = r"[^.,;!?|\n]{1,64}[.,;!?|\n]*"
"""A phrase ends after punctuation, or after 64 characters."""

RANGES_PER_PARTITION = 4


def _node(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ""), 256)


def tree(text: Column) -> Column:
    """Struct of ``root``, ``sections`` (each with ``node`` and ``paragraphs``) and ``phrases``; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    paragraphs = lambda section: F.transform(F.split(section, "\n", -1), lambda p: F.sha2(p, 256))
    sections = F.transform(
        F.transform(F.split(text, "\n\n", -1), paragraphs),
        lambda p: F.struct(_node(p).alias("node"), p.alias("paragraphs")),
    )
    phrases = F.transform(F.regexp_extract_all(text, F.lit(PHRASE), F.lit(0)), lambda p: F.xxhash64(p))
    return F.struct(
        _node(F.transform(sections, lambda s: s["node"])).alias("root"),
        sections.alias("sections"),
        F.array_distinct(phrases).alias("phrases"),
    )


def likeness(a: Column, b: Column) -> Column:
    """How much two trees share, 0 to 1: 1 for equal texts only, else the Dice share of their phrases."""
    shared = F.size(F.array_intersect(a["phrases"], b["phrases"]))
    held = F.size(a["phrases"]) + F.size(b["phrases"])
    return F.when(a["root"] == b["root"], 1.0).otherwise(2.0 * shared / (held + 1))


def edits(a: Column, b: Column) -> Column:
    """The paragraphs in which two trees differ, as an array of (``section``, ``paragraph``) from 0.

    Only sections whose nodes differ are compared; a paragraph that one side lacks counts as changed.
    """
    numbered = lambda parts: F.transform(parts, lambda x, i: F.struct(i.alias("i"), x.alias("x")))
    pairs = F.transform(
        F.arrays_zip(a["sections"].alias("l"), b["sections"].alias("r")),
        lambda s, i: F.struct(i.alias("i"), s["l"].alias("l"), s["r"].alias("r")),
    )
    changed = F.filter(pairs, lambda s: ~s["l"]["node"].eqNullSafe(s["r"]["node"]))
    located = F.transform(
        changed,
        lambda s: F.transform(
            F.filter(
                numbered(F.arrays_zip(
                    F.coalesce(s["l"]["paragraphs"], F.array().cast("array<string>")).alias("l"),
                    F.coalesce(s["r"]["paragraphs"], F.array().cast("array<string>")).alias("r"),
                )),
                lambda p: ~p["x"]["l"].eqNullSafe(p["x"]["r"]),
            ),
            lambda p: F.struct(s["i"].alias("section"), p["i"].alias("paragraph")),
        ),
    )
    return F.flatten(located)


def with_following(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add as ``name`` the ``value`` of the next row by descending ``key``; the last row gets the first one's.

    Rows are ordered within ranges of the key, and the top row of each range is
    also sent to the range above, so no task sees more than a range. Rows of
    equal key follow each other by a hash of the value; null keys come last.
    """
    spark = df.sparkSession
    ranges = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = df.agg(F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 100 * ranges)).head()[0]
    cuts = sorted(set(cuts or []))
    steps = [1 << b for b in range(len(cuts).bit_length() - 1, -1, -1)]
    place = F.lit(0)
    if cuts:
        edges, most = F.lit(cuts), F.lit(len(cuts))
        place = F.aggregate(
            F.lit(steps),
            F.lit(0),
            lambda low, step: F.when(
                (low + step <= most) & (F.get(edges, low + step - 1) < F.col(key)), low + step
            ).otherwise(low),
        )
    placed = df.withColumns({"_range": place, "_tie": F.xxhash64(value)})
    tops = placed.groupBy("_range").agg(F.max(F.struct(key, "_tie")).alias("_top")).orderBy("_range").collect()
    above = {t["_range"]: tops[(i + 1) % len(tops)]["_range"] for i, t in enumerate(tops)}
    kind = placed.select("_range", F.struct(key, "_tie").alias("_top"), F.lit(0).alias("_above")).schema
    guests = spark.createDataFrame([(t["_range"], t["_top"], above[t["_range"]]) for t in tops], kind)
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))
    visit = F.struct(F.col("_above").alias("range"), F.lit(True).alias("guest"))
    is_top = F.struct(key, "_tie").eqNullSafe(F.col("_top"))
    order = Window.partitionBy("_at.range").orderBy("_at.guest", F.desc_nulls_last(key), F.desc("_tie"))
    return (
        placed.join(F.broadcast(guests), "_range", "left")
        .withColumn("_at", F.explode(F.when(is_top, F.array(own, visit)).otherwise(F.array(own))))
        .withColumn(name, F.lead(value).over(order))
        .where(~F.col("_at.guest"))
        .drop("_range", "_tie", "_top", "_above", "_at")
    )


def fingerprint_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The edited copy keeps the first half of the text; the start of the next
    document by descending id takes the place of the rest.
    """
    docs = table(spark, raw_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = F.length("text")
    edited = F.concat(F.left("text", n - F.floor(n / 2)), F.left("next_text", F.floor(n / 2)))
    trees = (
        with_following(docs, "doc_id", "text", "next_text")
        .withColumns({"edited_text": edited, "n_chars": n.cast("long")})
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited_text", 256).alias("edited_sha256"),
            tree(F.col("text")).alias("own"),
            tree(F.col("edited_text")).alias("edited"),
            tree(F.col("next_text")).alias("following"),
        )
    )
    own, edited = F.col("own"), F.col("edited")
    return trees.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        own["root"].alias("fingerprint"),
        edited["root"].alias("edited_fingerprint"),
        likeness(own, edited).alias("near_edited"),
        likeness(own, F.col("following")).alias("near_next"),
        F.size(edits(own, edited)).alias("edited_paragraphs"),
    )
