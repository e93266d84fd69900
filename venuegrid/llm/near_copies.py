"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; the smallest values of a text are its
sketch. Texts with the same shingle set form a class and go on as one. Each run
of successive retained values has an inverted list of the classes that hold it:
single values may be everywhere in a large corpus, a run of three is shared by
related texts only. First every member of a list is paired with the list's
leader. The sketch of the union estimates the similarity, and the full shingle
sets confirm it. Longer runs have lists too: in a large group of varied copies
they gather those that are closest to each other, each with a leader. This joins
most copies at little cost. Where a list still holds texts of several groups, all
of them are compared with each other on their full sets.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuegrid.llm.components import components
from venuegrid.llm.frames import table, with_arrow_columns
from venuegrid.llm.textarrays import lists, shingles, text_bytes, word_hashes
from venuegrid.session import materialize

SKETCH = 32
"""Hash values kept of each text."""
RUNS = (3, 6, 12)
"""Successive retained values that make one list.

Texts that share 80 hundredths of a union of 6 to 32 shingles always have a run of
three in common, larger ones miss it about once in 100,000 pairs.
"""
BLOCK_TEXTS = 2_000
BLOCK_SHINGLES = 1 << 19
"""A list of more texts or shingles is cut into blocks, and each block meets each other one."""
COLUMNS = 2_048
"""Shingles that are counted at a time when the texts of a block are compared."""
WIDTH = 5
PERCENT = 80
MARGIN = 30
"""Pairs are confirmed on full sets if the estimate is at most this far below the limit (about four deviations)."""
SHIPPED_IDS = 1_000_000
"""Up to this many ids are sent to all tasks; beyond it they are joined by shuffling."""


def _sets(texts: pa.Array, width: int) -> list:
    return list(shingles(*word_hashes(*text_bytes(texts)), width))


def _set_keys(sets: list) -> pa.Array:
    return pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary())


def sketches(df: DataFrame, text: str, width: int, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``n_shingles``, ``set_key`` (equal for equal sets) and ``sketch`` to each row."""

    def run(texts: pa.Array):
        sets = _sets(texts, width)
        small = lists([s[:SKETCH] >> 1 for s in sets], pa.int64())
        return [pa.array([len(s) for s in sets]), _set_keys(sets), small]

    return with_arrow_columns(df, text, "n_shingles long, set_key binary, sketch array<long>", run, drop)


def _checked_broadcast(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= SHIPPED_IDS else df


def _list_keys(percent: int) -> Column:
    """The lists that a sketch belongs to, each with ``value`` and whether its runs are the shortest.

    Sets of 4 and 5 shingles that are alike may share a run of two only; smaller
    ones are alike only if they are equal. Lower limits break the runs, so there
    every value has its list.
    """
    if percent < 80:
        return F.transform("sketch", lambda v: F.struct(v.alias("value"), F.lit(True).alias("shortest")))
    size = F.size("sketch")

    def runs(n: int) -> Column:
        key = lambda i: F.struct(F.xxhash64(F.slice("sketch", i, n)).alias("value"), F.lit(n <= RUNS[0]).alias("shortest"))
        return F.when(size >= n, F.transform(F.sequence(F.lit(1), size - (n - 1)), key)).otherwise(F.array())

    longer = F.concat(*[runs(n) for n in RUNS])
    return F.when(size > 5, longer).when(size > 3, F.concat(runs(2), longer))


def _leader_pairs(members: DataFrame, order: Column, percent: int) -> DataFrame:
    """Each member with the first of its lists in this order, if their sizes allow the wanted similarity."""
    leaders = members.groupBy("value").agg(F.min(F.struct(order.alias("order"), "node", "n_shingles")).alias("l"))
    smaller, larger = F.least("n_shingles", "l.n_shingles"), F.greatest("n_shingles", "l.n_shingles")
    return (
        members.join(leaders, "value")
        .where((F.col("node") != F.col("l.node")) & (100 * smaller >= percent * larger))
        .select(F.greatest("node", "l.node").alias("node"), F.least("node", "l.node").alias("leader"))
        .distinct()
    )


def _alike(shared: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (a + b - shared)


def _estimated(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose union sketch allows the wanted similarity."""
    sketch = classes.select("node", "sketch")
    leader = sketch.select(F.col("node").alias("leader"), F.col("sketch").alias("other"))
    union = F.slice(F.array_sort(F.array_union("sketch", "other")), 1, SKETCH)
    shared = F.size(F.array_intersect(union, F.array_intersect("sketch", "other")))
    joined = pairs.join(sketch, "node").join(leader, "leader")
    return joined.where(100 * shared >= (percent - MARGIN) * F.size(union)).select("node", "leader")


def _full_sets(nodes: DataFrame, classes: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """The whole shingle set of each node; only the texts of these nodes are read again."""
    needed = materialize(nodes.join(classes, "node").select("node", "set_key", F.col("first_id").alias("id")), purpose="ids")
    wanted = _checked_broadcast(needed.select("id").distinct())

    def run(texts: pa.Array):
        sets = _sets(texts, width)
        return [_set_keys(sets), lists(sets, pa.int64())]

    texts = docs.join(wanted, docs["id"].eqNullSafe(wanted["id"]), "left_semi")
    full = with_arrow_columns(texts, "text", "set_key binary, held array<long>", run, drop=("text",))
    full = full.join(_checked_broadcast(needed.select("node", "set_key", F.col("id").alias("first_id"))), "set_key")
    full = full.where(F.col("id").eqNullSafe(F.col("first_id"))).select("node", "held").dropDuplicates(["node"])
    return materialize(full, purpose="sets")


def _confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are alike."""
    leader = full.select(F.col("node").alias("leader"), F.col("held").alias("other"))
    shared = F.size(F.array_intersect("held", "other"))
    joined = pairs.join(full, "node").join(leader, "leader")
    return joined.where(_alike(shared, F.size("held"), F.size("other"), percent)).select("node", "leader")


def _open_lists(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of all lists that hold several groups, once for each pair of blocks they are in.

    Lists with the same members count as one. The shortest runs suffice, as texts
    that share a longer one share these too.
    """
    members = members.where("shortest").join(groups, "node", "left").select(
        "node", "n_shingles", F.coalesce("component", "node").alias("component"), "value"
    )
    same = [F.bit_xor(F.xxhash64("node")), F.min("component"), F.max("component"), F.count("*"), F.sum("n_shingles")]
    names = ["members", "least", "most", "texts", "shingles"]
    lists = members.groupBy("value").agg(*[c.alias(n) for c, n in zip(same, names, strict=True)]).where("least <> most")
    blocks = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("shingles") / BLOCK_SHINGLES))
    lists = lists.groupBy(*names).agg(F.min("value").alias("value")).select("value", blocks.alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least(own, i), F.greatest(own, i)))
    return members.join(lists, "value").select("node", "component", "value", F.explode(meets).alias("block"))


def joined_groups(component: np.ndarray, sets: pa.ListArray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Groups with texts that are alike, each with the one it joins; every text is compared with all of other groups."""
    names, group, texts = np.unique(component, return_inverse=True, return_counts=True)
    others = np.flatnonzero(group != np.argmax(texts))
    sizes = np.diff(sets.offsets.to_numpy())
    _, column, held = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    place = np.where(held > 1, np.cumsum(held > 1) - 1, -1)[column]
    order = np.argsort(place, kind="stable")
    owner, place = np.repeat(np.arange(len(sizes)), sizes)[order], place[order]
    shared = np.zeros((len(others), len(sizes)), dtype=np.float32)
    for start in range(0, np.count_nonzero(held > 1), COLUMNS):
        a, b = np.searchsorted(place, [start, start + COLUMNS])
        holds = np.zeros((len(sizes), COLUMNS), dtype=np.float32)
        holds[owner[a:b], place[a:b] - start] = 1
        shared += holds[others] @ holds.T
    alike = (100 + percent) * shared.astype(np.int64) >= percent * (sizes[others][:, None] + sizes)
    alike &= group[others][:, None] != group
    joined = np.arange(len(names))
    for row in np.flatnonzero(alike.any(axis=1)):
        met = np.unique(joined[np.append(group[alike[row]], group[others[row]])])
        joined[np.isin(joined, met)] = met[0]
    moved = joined != np.arange(len(names))
    return names[moved], names[joined[moved]]


def _remaining_links(members: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links between groups whose texts share a list."""

    def compare(block: pa.Table) -> pa.Table:
        sets = block.column("held").combine_chunks()
        found = joined_groups(block.column("component").to_numpy(), sets, percent)
        return pa.table([pa.array(c, pa.int64()) for c in found], names=["node", "leader"])

    held = members.join(full, "node").select("value", "block", "component", "held")
    return held.groupBy("value", "block").applyInArrow(compare, "node long, leader long").distinct()


def group_copies(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """One row per input row: ``key``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked if their sets of ``width`` successive words (A-Z
    lower-cased) share ``percent`` hundredths of their union. ``component_id`` is
    the smallest key that links lead to. Texts of fewer words count as one
    shingle; null texts and those without words are linked with nothing. Other
    columns of the input are not returned, so their names cannot clash.
    """
    docs = df.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    base = sketches(docs.withColumn("text_hash", F.xxhash64("text")), "text", width, drop=("text",))
    base = materialize(base, purpose="sketches")
    classes = (
        base.where("n_shingles > 0")
        .groupBy("set_key", "n_shingles")
        .agg(F.min("id").alias("first_id"), F.first("sketch").alias("sketch"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    classes = materialize(classes, purpose="classes")
    members = classes.select("node", "n_shingles", F.inline(_list_keys(percent)))
    shared = members.groupBy("value").count().where("count > 1").select("value")
    members = members.join(shared, "value").withColumn("in_lists", F.count("*").over(Window.partitionBy("node")))
    members = materialize(members, purpose="lists")
    # The member that shares most lists has the fewest changes of its own, and so is near most other copies.
    pairs = _leader_pairs(members, -F.col("in_lists"), percent)
    pairs = materialize(_estimated(pairs, classes, percent), purpose="pairs")
    full = _full_sets(members.select("node").distinct(), classes, docs, width)
    groups = components(_confirmed(pairs, full, percent), "node", "leader")
    apart = _remaining_links(_open_lists(members, groups), full, percent)
    groups = components(groups.select("node", F.col("component").alias("leader")).union(apart), "node", "leader")
    named = classes.join(groups, "node", "left").select(
        "set_key", "first_id", F.coalesce("component", "node").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("set_key", "component_id")
    found = base.drop("sketch").join(named, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select(
        F.col("id").alias(key),
        "text_hash",
        "n_shingles",
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def drop_copies(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """The rows of ``df`` without near-duplicates: of each group the row with the smallest key stays.

    Rows repeated as a whole, with key and text, stay once as well.
    """
    found = materialize(group_copies(df, key, text, width, percent), purpose="copies")
    hashed = df.withColumn("_text_hash", F.xxhash64(F.coalesce(text, F.lit(""))))
    if not found.groupBy(key, "text_hash").count().where("count > 1").isEmpty():
        hashed = hashed.dropDuplicates([key, "_text_hash"])
    gone = _checked_broadcast(found.where(~F.col("kept")).select(F.col(key).alias("_gone"), "text_hash").distinct())
    same = hashed[key].eqNullSafe(gone["_gone"]) & (hashed["_text_hash"] == gone["text_hash"])
    return hashed.join(gone, same, "left_anti").drop("_text_hash")


def group_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on pairs of successive words."""
    found = group_copies(table(spark, raw_dir, "documents"), width=2)
    return found.select("doc_id", "n_shingles", "component_id", "kept")
