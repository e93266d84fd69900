"""Merkle manifest of a dataset: which rows are still what they were when it was built.

Each row is a leaf, hashed from its chosen fields. The leaves of a group, in order of
their key, are hashed in runs of eight, and so are the results, up to the group's root;
the groups' roots are hashed in the same way to one root of the dataset. Every built
node is stored as a row that names its parent and holds its children's hashes.

To check rows against the root, a recursive query climbs from the leaves: at each node
it puts the hash carried up in its place among its siblings, hashes them, and appends
the siblings to the proof. The leaves of one run climb in one row, as they share all
siblings above the run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuegrid.llm.frames import remainder, table
from venuegrid.session import materialize

RUN = 8
"""Successive nodes that have one parent."""
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TOP = "top"
"""Name of the tree over the groups; a group's own tree is named by ``_tree``."""

CLIMB = """
WITH RECURSIVE climb (run, parent, places, folded, beside, above) AS (
    SELECT run, parent, places, claimed, CAST(NULL AS ARRAY<BINARY>), X'' FROM {runs}
    UNION ALL
    SELECT
        climb.run,
        node.parent,
        transform(climb.places, p -> node.place),
        transform(
            arrays_zip(climb.places, climb.folded),
            leaf -> unhex(sha2(lower(concat(
                hex(substring(node.children, 1, 32 * leaf.places)),
                hex(leaf.folded),
                hex(substring(node.children, 32 * leaf.places + 33))
            )), 256))
        ),
        coalesce(climb.beside, transform(
            climb.places,
            p -> concat(substring(node.children, 1, 32 * p), substring(node.children, 32 * p + 33))
        )),
        if(climb.beside IS NULL, X'', concat(
            climb.above,
            substring(node.children, 1, 32 * climb.places[0]),
            substring(node.children, 32 * climb.places[0] + 33)
        ))
    FROM climb JOIN {nodes} node ON climb.parent = node.node
)
SELECT run, folded, beside, above FROM climb WHERE parent IS NULL
"""


@dataclass
class Manifest:
    """The stored tables of a built manifest.

    ``leaves``: ``leaf_key``, ``tree``, ``leaf``, ``claimed``, ``parent``, ``place``;
    ``nodes``: ``node``, ``parent``, ``place``, ``children``, ``hash``; ``subroots``:
    ``tree``, ``hash``; ``root``: one ``hash``, or no row for an empty dataset. Hashes
    are binary.
    """

    leaves: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    root: DataFrame


def leaf_hash(fields: dict[str, Column]) -> Column:
    """SHA-256 of the fields in order, each as its byte count, a colon and its text, or as ``-`` if null."""
    texts = [c.cast("string") for c in fields.values()]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _hex(c: Column) -> Column:
    return F.lower(F.hex(c))


def _tree(group: str) -> Column:
    """A name that differs for all groups and orders them bytewise, null first."""
    return F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))


def numbered(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``number``, each row's place in its group from 0, and ``width``, the group's size.

    Rows are sorted in ranges, so that a group may be spread over many tasks.
    """
    ranges = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    rows = materialize(ranges.withColumn("_row", F.monotonically_increasing_id()), purpose="order")
    part = F.shiftright("_row", 33)
    sizes = rows.groupBy(group, part.alias("_part")).agg(F.min("_row").alias("_first"), F.count("*").alias("_size"))
    whole = Window.partitionBy(group)
    before = F.sum("_size").over(whole.orderBy("_part")) - F.col("_size")
    starts = sizes.select(group, "_part", "_first", before.alias("_before"), F.sum("_size").over(whole).alias("width"))
    found = rows.withColumn("_part", part).join(starts, [group, "_part"])
    return found.withColumn("number", F.col("_row") - F.col("_first") + F.col("_before")).drop("_row", "_part", "_first", "_before")


def _name(level: int) -> Column:
    return F.concat_ws(":", F.lit(level), F.floor(F.col("number") / RUN), "tree")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """Nodes of trees with the leaves (``tree``, ``number``, ``width``, ``hash``), one frame for each level above them."""
    widest = leaves.agg(F.max("width")).head()[0] or 0
    built, below = [], leaves.select("tree", "number", "width", "hash")
    while widest > 1:
        children = F.transform(F.array_sort(F.collect_list(F.struct("number", "hash"))), lambda c: c["hash"])
        nodes = (
            below.where("width > 1")
            .groupBy("tree", _name(len(built) + 1).alias("node"), F.floor(F.col("number") / RUN).alias("number"))
            .agg(children.alias("hashes"), F.ceil(F.first("width") / RUN).alias("width"))
            .withColumn("children", F.aggregate("hashes", F.lit(b""), lambda joined, c: F.concat(joined, c)))
            .withColumn("hash", F.unhex(F.sha2(_hex(F.col("children")), 256)))
            .drop("hashes")
        )
        below = materialize(nodes, purpose="nodes")
        built.append(below)
        widest = -(-widest // RUN)
    return built


def _linked(rows: DataFrame, level: int, tops: DataFrame | None) -> DataFrame:
    """Add ``parent`` and the ``place`` among its children; a tree's last node has its parent in the tree above."""
    inner = F.col("width") > 1
    place = F.col("number") % RUN
    if tops is None:
        return rows.withColumn("parent", F.when(inner, _name(level + 1))).withColumn("place", F.when(inner, place).otherwise(0).cast("int"))
    found = rows.join(tops, "tree", "left")
    return found.withColumn("parent", F.when(inner, _name(level + 1)).otherwise(F.col("top_parent"))).withColumn(
        "place", F.when(inner, place).otherwise(F.col("top_place")).cast("int")
    )


def build(df: DataFrame, key: str, group: str, leaf: Column, claimed: Column) -> Manifest:
    """Build the manifest over the ``leaf`` hashes of all rows and store it.

    ``claimed`` is the hash that each row has at a later check. Rows of equal key are
    ordered by their leaf, and null keys come first.
    """
    rows = df.select(F.col(key).alias("leaf_key"), _tree(group).alias("tree"), leaf.alias("hash"), claimed.alias("claimed"))
    leaves = materialize(numbered(rows, "tree", ["leaf_key", "hash"]), purpose="leaves")
    levels = _levels(leaves)
    last = [x.where("width = 1").select("tree", "hash") for x in (leaves, *levels)]
    subroots = last[0]
    for x in last[1:]:
        subroots = subroots.union(x)
    subroots = materialize(subroots, purpose="subroots")
    ordered = numbered(subroots.withColumn("all", F.lit(0)), "all", ["tree"]).withColumnRenamed("tree", "group_tree")
    ordered = materialize(ordered.withColumn("tree", F.lit(TOP)), purpose="groups")
    above = _levels(ordered)
    tops = _linked(ordered, 0, None).select(F.col("group_tree").alias("tree"), F.col("parent").alias("top_parent"), F.col("place").alias("top_place"))
    columns = ["node", "parent", "place", "children", "hash"]
    nodes = [_linked(x, i, tops).select(columns) for i, x in enumerate(levels, 1)]
    nodes += [_linked(x, i, None).select(columns) for i, x in enumerate(above, 1)]
    root = (above[-1] if above else ordered).select("hash")
    stored = df.sparkSession.createDataFrame([], "node string, parent string, place int, children binary, hash binary")
    for x in nodes:
        stored = stored.union(x)
    leaves = _linked(leaves, 0, tops).select("leaf_key", "tree", F.col("hash").alias("leaf"), "claimed", "parent", "place")
    return Manifest(materialize(leaves, purpose="leaves"), materialize(stored, purpose="nodes"), subroots, root)


def verify(manifest: Manifest) -> DataFrame:
    """Check every row's claimed hash against the root.

    One row per leaf: ``leaf_key``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of
    all siblings on the way up), ``folded_root`` and ``verified``, hashes in lowercase hex.
    """
    spark = manifest.nodes.sparkSession
    leaf = F.struct("place", "leaf_key", "leaf", "claimed")
    runs = manifest.leaves.groupBy("tree", "parent").agg(F.array_sort(F.collect_list(leaf)).alias("leaves"))
    runs = runs.select("tree", "parent", "leaves", F.monotonically_increasing_id().alias("run"))
    runs = materialize(runs, purpose="runs")
    start = runs.select("run", "parent", F.col("leaves.place").alias("places"), F.col("leaves.claimed").alias("claimed"))
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, -1)  # the rows of all levels count, one for each run and level
    try:
        climbed = materialize(spark.sql(CLIMB, runs=start, nodes=manifest.nodes), purpose="climb")
    finally:
        spark.conf.set(limit, before)
    beside = F.coalesce("beside", F.transform("leaves", lambda _: F.lit(b"")))
    each = F.explode(F.arrays_zip("leaves", "folded", beside.alias("beside"))).alias("x")
    found = runs.join(climbed, "run").select("tree", "above", each)
    found = found.join(manifest.subroots.withColumnRenamed("hash", "subroot"), "tree")
    root = manifest.root.agg(F.first("hash")).scalar()
    return found.select(
        F.col("x.leaves.leaf_key").alias("leaf_key"),
        _hex(F.col("x.leaves.leaf")).alias("leaf"),
        _hex(F.col("subroot")).alias("subroot"),
        _hex(root).alias("root"),
        F.sha2(_hex(F.concat("x.beside", "above")), 256).alias("proof_sha256"),
        _hex(F.col("x.folded")).alias("folded_root"),
        (F.col("x.folded") == root).alias("verified"),
    )


def verify_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Check the documents, a third of them with their capitals A-Z lost, against the manifest of the originals."""
    docs = table(spark, raw_dir, "documents").select(*FIELDS)
    fields = {f: F.col(f) for f in FIELDS}
    lost = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaf = leaf_hash(fields)
    claimed = F.when(remainder("doc_id", 3) == 0, leaf_hash({**fields, "text": lost})).otherwise(leaf)
    return verify(build(docs, "doc_id", "lang", leaf, claimed)).withColumnRenamed("leaf_key", "doc_id")
