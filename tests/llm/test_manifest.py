"""The dataset manifest against a plain build of the same tree, on made-up rows."""

import random
from hashlib import sha256
from itertools import groupby
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from venuegrid.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, hash string, tree string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    fields = [row[0], row[1], row[2], row[3], text]
    return digest(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def climb(hashes):
    """Root of a list of hashes, and for each its siblings and their places on the way up."""
    paths = [[] for _ in hashes]
    members = [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = [range(i, min(i + 8, len(hashes))) for i in range(0, len(hashes), 8)]
        for run in runs:
            for k in run:
                for m in members[k]:
                    paths[m].append(([hashes[x] for x in run], k - run[0]))
        members = [[m for k in run for m in members[k]] for run in runs]
        hashes = [digest(*[hashes[k] for k in run]) for run in runs]
    return (hashes or [None])[0], paths


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, bytes.fromhex(leaf(r, r[4]))))
    trees = [list(g) for _, g in groupby(rows, key=lambda r: r[2])]
    subs = [climb([leaf(r, r[4]) for r in tree]) for tree in trees]
    root, tops = climb([s for s, _ in subs])
    for tree, (subroot, paths), top in zip(trees, subs, tops, strict=True):
        for row, path in zip(tree, paths, strict=True):
            lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4] or "")
            tampered = crc32(str("" if row[0] is None else row[0]).encode()) % 3 == 0 and row[4] is not None
            folded, proof = leaf(row, lower if tampered else row[4]), ""
            for run, place in path + top:
                proof += "".join(run[:place] + run[place + 1 :])
                folded = digest(*run[:place], folded, *run[place + 1 :])
            yield row[0], leaf(row, row[4]), subroot, root, digest(proof), folded, folded == root


def made_up_rows(count):
    r = random.Random(count)
    langs = ["en"] * 6 + ["de", None, "", "é"] + [f"l{i}" for i in range(9)]
    return [(i, r.choice(["web", None]), r.choice(langs), r.choice([None, i]), r.choice(["Ab é", "x", "", None, "Q" * 50_000]), "h", "t") for i in range(count)]


@pytest.mark.parametrize("count", [0, 1, 9, 700])
def test_equals_a_plain_build(spark, tmp_path, count):
    rows = made_up_rows(count)
    if count > 9:
        rows += [rows[5], rows[5], (None, "web", "en", 1, "Null id", "h", "t"), (None, "web", "en", 1, "Another", "h", "t")]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"file://{tmp_path}/documents.parquet")
    found = manifest.verify_documents(spark, f"file://{tmp_path}")
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    order = lambda r: tuple(str(x) for x in r)
    assert sorted(map(tuple, found.collect()), key=order) == sorted(expected(rows), key=order)


def test_numbers_run_through_groups(spark):
    df = spark.range(1000).withColumn("g", F.when(F.col("id") % 10 > 3, "a").otherwise("b")).repartition(7)
    rows = manifest.numbered(df, "g", ["id"]).orderBy("g", "id").collect()
    assert [r["number"] for r in rows] == [*range(600), *range(400)]
    assert {(r["g"], r["width"]) for r in rows} == {("a", 600), ("b", 400)}
