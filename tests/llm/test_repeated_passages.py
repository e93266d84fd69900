"""Removal of repeated passages against brute force, on made-up texts."""

import random

import pytest

from venuegrid.llm import repeated_passages


def brute_force(rows, width):
    """Windows as tuples of words, with the smallest id of each."""
    words = [(i, (t or "").encode().split()) for i, t in rows]
    least = {}
    for i, w in words:
        for k in range(len(w) - width + 1):
            if i is not None:
                key = tuple(w[k : k + width])
                least[key] = min(i, least.get(key, i))
    for i, w in words:
        gone = set()
        for k in range(len(w) - width + 1):
            if i is not None and least[tuple(w[k : k + width])] < i:
                gone |= set(range(k, k + width))
        yield i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()


def made_up_rows():
    r = random.Random(4)
    word = lambda: "".join(r.choices("abcdeé", k=r.randint(1, 3)))
    common = [[word() for _ in range(n)] for n in (5, 13, 14, 40)]
    rows = []
    for i in range(120):
        parts = [r.choice(common) if r.random() < 0.4 else [word() for _ in range(r.randint(0, 20))] for _ in range(r.randint(0, 5))]
        rows.append((r.randint(0, 100), r.choice([" ", "\t\n", "  "]).join(w for p in parts for w in p)))
    loop = " ".join(["ha"] * 300)
    rows += [(7, None), (8, ""), (9, "  "), (None, rows[3][1]), (None, loop), (200, loop), (201, loop + " ho"), rows[5], rows[5]]
    return rows + [(300, " ".join(word() for _ in range(30_000))), (301, " ".join(common[1])), (302, " ".join(common[1]).upper())]


@pytest.mark.parametrize("cells", [64, 1 << 20])
def test_equals_brute_force_with_full_and_roomy_sketches(spark, cells):
    rows = made_up_rows()
    df = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, row string, n_words int").repartition(5)
    found = repeated_passages.drop_repeats(df, cells=cells)
    assert found.columns == ["doc_id", "text", "row", "n_words", "n_removed", "kept_text"]
    key = lambda x: (x[0] is None, x)
    got = sorted(((r["doc_id"] is None, r["doc_id"] or 0, r["n_words"], r["n_removed"], r["kept_text"]) for r in found.collect()))
    assert got == sorted((i is None, i or 0, *rest) for i, *rest in brute_force(rows, 13))


def test_other_widths_and_no_rows(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r["doc_id"], r["kept_text"]) for r in repeated_passages.drop_repeats(df, words=6, phrase=2, cells=1 << 12).collect()}
    assert got == {(i, kept) for i, _, _, kept in brute_force(rows, 6)}
    assert repeated_passages.drop_repeats(df.limit(0), cells=64).count() == 0
