"""The whole corpus pipeline on small made-up tables, with odd rows and without any."""

import random

import pytest

import corpus_pipeline


def prose(seed: int, count: int = 60) -> str:
    """Made-up sentences."""
    r = random.Random(seed)
    words = ["".join(r.choices("abcdefghilmnorstu", k=r.randint(2, 8))) for _ in range(count)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(words))


def write_tables(spark, folder, docs, labels, items):
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": (items, "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"file://{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    row = lambda i, text: (i, text, "en", "web", len(text or ""))
    good = [row(i, prose(i)) for i in range(40)]
    bad = [row(i, " ".join(w + "|#|" for w in prose(i).split())) for i in range(100, 140)]
    copies = [row(200, prose(3) + " more"), row(201, prose(3)), (202, prose(3), None, None, None)]
    leak = [row(300, prose(500) + " " + prose(900, 25) + " " + prose(501))]
    odd = [row(400, None), row(401, ""), row(402, " \n"), (None, prose(77), None, None, None), row(403, prose(8, 20_000))]
    labels = [(r[0], 1, 0) for r in good] + [(r[0], 0, 0) for r in bad] + [(5, None, None), (None, 1, 0)]
    write_tables(spark, folder, good + bad + copies + leak + odd, labels, [(1, prose(900, 25)), (2, None), (3, "")])
    return corpus_pipeline.run(spark, f"file://{folder}").collect()


def test_clean_documents_stay_and_others_go(result):
    kept = {r["doc_id"] for r in result}
    assert set(range(40)) <= kept and 403 in kept
    assert not kept & set(range(100, 140)), "poor documents go"
    assert not kept & {200, 201, 202}, "one of each group of copies stays"
    assert 300 not in kept, "documents with a benchmark item go"
    assert not kept & {400, 401, 402}, "documents without a letter go"


def test_pieces_decode_to_the_text(result):
    assert all(r["decodes_exactly"] and r["piece_ids"] for r in result)


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, f"file://{tmp_path}").count() == 0
