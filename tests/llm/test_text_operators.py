"""Text operators on small made-up rows, with nulls, empty texts, ties, repeated rows and clashing column names."""

import gzip
import hashlib
import math
import os
import random
import re
import tracemalloc
from base64 import b32encode
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from venuegrid.llm import (
    benchmark_leaks,
    html_blocks,
    html_text,
    language,
    language_model,
    merkle,
    near_copies,
    pieces,
    quality,
    url_filter,
    warc,
)
from venuegrid.llm.textarrays import slices, text_bytes, word_hashes

SCHEMA = "doc_id long, text string, lang string, score string, set_key int"


def words(seed: int, count: int, letters: str = "abcdefgh") -> str:
    """Made-up words."""
    r = random.Random(seed)
    return " ".join("".join(r.choices(letters, k=r.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    """Two languages of different letters, near copies of one text, and odd rows (all made up)."""
    rows = [(i, words(i, 60), "aa", "x", i) for i in range(20)]
    rows += [(i, words(i, 60, "mnopqrst"), "bb", "x", i) for i in range(20, 40)]
    base = words(99, 100).split()
    rows += [(50 + i, " ".join([*base[:i], "changed", *base[i + 1 :]]), "aa", None, 1) for i in range(6)]
    rows += [(60, None, "aa", "x", 1), (61, "", "bb", "x", 1), (62, "12 !?", None, "x", 1), (None, words(3, 60), "aa", "x", 1)]
    rows += [(3, words(3, 60), "aa", "x", 3), (63, "one", "aa", "x", 1), (64, words(7, 40_000), "aa", "x", 1)]
    rows += [(70, "p q r s t u v", None, "x", 1), (71, "p q r s t u", None, "x", 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_site_rules_take_the_longest_and_patterns_fill_in(spark):
    urls = ["http://A.Example.NET/en/1?x", "https://example.net/de/", "http://x.net", "http://ads-track.example.org/a", None, "no address", "http://x.org/fr/?q", "http://notexample.com/de/"]
    df = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    rows = {r["page_id"]: r for r in url_filter.judge(df).collect()}
    assert [rows[i]["rule"] for i in range(8)] == ["example.net/en/", "net/", None, None, None, None, "org/fr/", None]
    assert [rows[i]["verdict"] for i in range(8)] == ["allow", "block", "allow", "block", "allow", "allow", "allow", "allow"]
    assert (rows[0]["host"], rows[0]["path"], rows[4]["host"], rows[5]["path"]) == ("a.example.net", "/en/1", "", "")


def test_suffix_automaton_spells_every_part():
    text = b"abracadabra"
    steps = language.suffix_automaton(text)
    for i in range(len(text)):
        for j in range(i + 1, len(text) + 1):
            state = 0
            for c in text[i:j]:
                state = steps[state][c]
    assert ord("z") not in steps[0]


def test_language_follows_the_letters(docs, no_docs):
    parser = language.fit(docs)
    rows = language.identify(docs, parser).collect()
    assert all(r["lang_pred"] == r["lang"] for r in rows if r["doc_id"] is not None and r["doc_id"] < 40)
    assert {r["lang_pred"] for r in rows if r["doc_id"] in (60, 61, 62)} == {"und"}
    assert {r["lang_pred"] for r in language.identify(docs, language.fit(no_docs)).collect()} == {"und"}
    assert language.identify(no_docs, parser).count() == 0


def test_fingerprints_tell_equality_and_locate_edits(spark):
    df = spark.createDataFrame([("a. b\nc\n\nd\ne", "a. b\nc\n\nd\nX\nf"), (None, ""), ("a\n\nb", "a\nb")], "l string, r string")
    l, r = merkle.tree(F.col("l")), merkle.tree(F.col("r"))
    rows = df.select((l["root"] == r["root"]).alias("same"), merkle.likeness(l, r).alias("near"), merkle.edits(l, r).alias("edits")).collect()
    assert [x["same"] for x in rows] == [False, True, False]
    assert [tuple(e) for e in rows[0]["edits"]] == [(1, 1), (1, 2)] and rows[1]["near"] == 1.0 and rows[2]["near"] < 1


def test_following_row_wraps_around(spark):
    ids = random.Random(1).sample(range(1000), 300)
    df = spark.createDataFrame([(i, str(i)) for i in ids], "id long, v string").repartition(5)
    order = sorted(ids, reverse=True)
    want = {a: str(b) for a, b in zip(order, order[1:] + order[:1], strict=True)}
    assert {r["id"]: r["n"] for r in merkle.with_following(df, "id", "v", "n").collect()} == want


def brute_force_score(text: str, corpus: list[str], order: int) -> float:
    """Prediction by partial matching over plain dictionaries."""
    stream = lambda t: b"\n" + " ".join(re.findall(r"[^\x20\x09-\x0D]+", t or "")).encode().lower() + b"\n"
    counts = {}
    for t in map(stream, corpus):
        for i in range(1, len(t)):
            for k in range(min(i, order) + 1):
                after = counts.setdefault(t[i - k : i], {})
                after[t[i]] = after.get(t[i], 0) + 1

    def chance(context: bytes, byte: int) -> float:
        shorter = (lambda b: chance(context[1:], b)) if context else lambda b: 1 / 256
        after = counts.get(context)
        if not after:
            return shorter(byte)
        total = sum(after.values())
        if byte in after:
            return (after[byte] - 0.5) / total
        return len(after) / (2 * total) * shorter(byte) / (1 - sum(map(shorter, after)))

    t = stream(text)
    return sum(math.log10(chance(t[max(0, i - order) : i], t[i])) for i in range(1, len(t)))


def test_scores_equal_brute_force_however_much_is_shipped(spark, no_docs):
    """Made-up words of three scripts, so that most bytes are rare."""
    texts = [words(i, 12) for i in range(9)] + [words(i, 9, "привет") for i in range(3)] + [words(1, 9, "数据文本"), None, "", "A a", "A a"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    train = rows.where("doc_id % 3 > 0")
    corpus = [t for i, t in enumerate(texts) if i % 3]
    want = {i: brute_force_score(t, corpus, language_model.ORDER) for i, t in enumerate(texts)}
    known = [w for t in corpus for w in [*(t or "").lower().split(), None]]
    for shipped in (0, 300, 1 << 20):
        found = language_model.score(rows, train, shipped_runs=shipped, shipped_words=shipped // 10).collect()
        assert {r["doc_id"]: r["score"] for r in found} == pytest.approx(want, rel=1e-4)
        for r in found:
            tokens = [*(r["text"] or "").lower().split(), None]
            base = sum(math.log10((known.count(w) + 0.5) / (len(known) + 0.5 * (len(set(known)) + 1))) for w in tokens)
            assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(w in known for w in tokens), len(known))
            assert r["base_score"] == pytest.approx(base)
    assert language_model.score(no_docs, train).count() == 0
    assert all(r["score"] < 0 and r["n_known"] == 0 for r in language_model.score(rows, no_docs).collect())


def test_article_text_without_surroundings(spark):
    page = """<html><head><title>t</title><script>"<p>no</p>"</script></head><body><nav><a href=x>menu</a></nav>
    <article><h1>Head &amp; line</h1><p>One <b>two<br>three<p>four<aside>side</aside><div class="comments"><p>reader</p></div></article><footer>foot"""
    rows = spark.createDataFrame([(page, "clash"), (None, ""), ("", ""), ("<p", "")], "html string, text string")
    assert sorted(r["text"] for r in html_text.extract(rows).collect())[-1] == "Head & line One two three four"
    assert [b.text for b in html_blocks.blocks("<ul><li>a<li>b</ul>c")] == ["a", "b", "c"]
    for skipped in ("<svg/>", "<svg width='9' />", "<select>", "<svg>x</svg>", "<object>"):
        assert " ".join(b.text for b in html_blocks.blocks(f"<p>a {skipped} b</p><p>c")) == "a b c"
    assert [b.text for b in html_blocks.blocks("<p>a<script>b</p><p>c")] == ["a"]


def test_quality_votes_separate_noise(spark, no_docs):
    good = [(i, words(i, 80) + ".", 1) for i in range(30)]
    bad = [(i, " ".join(w + "###" for w in words(i, 80).split()), 0) for i in range(30, 60)]
    df = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    space = quality.fit(df.where("doc_id % 3 > 0"), df.where("doc_id % 3 > 0"))
    assert all(r["predicted"] == r["quality"] for r in quality.classify(df, space).collect())
    assert quality.fit(df, df.limit(0)) is None
    assert {r["score"] for r in quality.classify(df, None).collect()} == {0.5}


def test_quality_sample_takes_little_memory_for_long_texts(spark):
    df = spark.range(40).select(F.col("id").alias("doc_id"), F.repeat(F.concat(F.lit("some words "), F.col("id")), 20_000).alias("text"), (F.col("id") % 2).alias("quality"))
    tracemalloc.start()
    space = quality.fit(df, df)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(space.labels) == 40 and peak < df.agg(F.sum(F.length("text"))).head()[0]


def test_pieces_equal_the_library_and_point_into_the_source(docs):
    rows = pieces.encode(docs.where("doc_id >= 50 or doc_id is null")).collect()
    encoder = pieces.PieceEncoder(Path(os.environ["TOKENIZER_DIR"], pieces.MODEL).read_bytes())
    for r in rows:
        assert r["piece_ids"] == encoder.decoder.encode(r["text"] or "") and r["decoded"] == (r["text"] or "")
        assert r["piece_starts"][-1] == len((r["text"] or "").encode())
    text = "Zwei  Wörter\n☃ é"
    ids, starts = encoder.encode(text)
    parts = [text.encode()[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
    assert b"".join(parts) == text.encode()


@pytest.mark.parametrize("width", [2, 5])
def test_near_copies_equal_brute_force(docs, no_docs, width):
    rows = docs.where("doc_id is not null").select("doc_id", "text").collect()
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_copies.group_copies(docs, width=width).where("doc_id is not null").collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    kept = near_copies.drop_copies(docs, width=width)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == sorted(i for i, g in group.items() if i == g)
    assert near_copies.group_copies(no_docs).count() == 0


def test_varied_copies_are_joined_through_any_member(spark):
    """Made-up copies of one text, most of them near the limit of likeness."""
    r = random.Random(5)
    base = words(1, 300).split()
    texts = [" ".join(words(r.random(), 1) if r.random() < share else w for w in base) for share in [0.03 + 0.04 * r.random() for _ in range(500)]]
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if group[a] != group[b] and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    rows = near_copies.group_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(group))


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/\r\nx", "same"), (2, "http://b/", "same"), (3, None, None), (4, "http://c/?q", "WARC/1.1\r\n\r\né"), (2, "http://b/", "same")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(df, f"file://{tmp_path}/w")
    found = warc.assemble(warc.read_archives(spark, f"file://{tmp_path}/w")).collect()
    assert len(found) == 5 and sorted(r["type"] for r in found) == ["response"] * 3 + ["revisit"] * 2
    same = hashlib.sha1(b"same").digest()
    assert sum(r["payload_digest"] == b32encode(same).decode() for r in found) == 3
    assert "WARC/1.1\r\n\r\né".encode() in {bytes(r["payload"]) for r in found}
    assert all(r["request"] and r["metadata"]["content"].startswith("key: ") for r in found)
    other = tmp_path / "CRAWLS"
    other.mkdir()
    for i, part in enumerate((tmp_path / "w").glob("part-*")):
        (other / f"CRAWL{i}.WARC").write_bytes(part.read_bytes())
    assert warc.read_archives(spark, f"file://{other}").where("type in ('response', 'revisit')").count() == 5


@pytest.mark.parametrize("packed", [1, 7, 1 << 16])
def test_archives_are_unpacked_piece_by_piece(monkeypatch, packed):
    """Made-up records, one of them with the marks of another inside, in one or several gzip members or none."""
    monkeypatch.setattr(warc, "PACKED_BYTES", packed)
    blocks = [b"", b"WARC/1.1\r\n\r\nx", b"a" * 3000, b"\r\n\r\n", b"end"]
    records = [f"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: {len(b)}\r\n\r\n".encode() + b + b"\r\n\r\n" for b in blocks]
    for content in (b"".join(records), gzip.compress(b"".join(records)), b"".join(map(gzip.compress, records))):
        assert [r[-1] for r in warc.parse(content)] == blocks
    assert list(warc.parse(b"")) == list(warc.parse(gzip.compress(b""))) == []


def test_leaks_are_found_in_long_texts(spark, docs, no_docs):
    items = spark.createDataFrame([(1, " ".join(words(7, 40_000).split()[20_000:20_020])), (2, words(1234, 30)), (3, None), (4, "One"), (5, "")], "item_id int, text string")
    rows = {r["doc_id"]: [(x["item"], x["share"]) for x in r["leaks"]] for r in benchmark_leaks.find_leaks(docs, items).collect()}
    assert rows[64] == [(1, 1.0)] and rows[63] == [(4, 1.0)]
    assert not any(v for k, v in rows.items() if k not in (63, 64))
    assert benchmark_leaks.find_leaks(docs, no_docs.withColumnRenamed("doc_id", "item_id")).where("size(leaks) > 0").count() == 0


def test_short_and_long_items_are_always_found():
    text = words(3, 4000).split()
    cuts = [(at, n) for n in (5, 6, 7, 12, 20, 21, 60, 300) for at in range(7 * n % 11, 3600, 97)]
    index = benchmark_leaks.ItemIndex(cuts, pa.array([" ".join(text[at : at + n]) for at, n in cuts]))
    near = " ".join(text[:2000]), None, "", " ".join(text[2000:]), words(4, 900)
    found = index.contained(pa.array(near))
    sets = lambda part: {" ".join(part[i : i + 5]) for i in range(len(part) - 4)}
    for places, own in zip(found, near, strict=True):
        held = sets((own or "").split())
        share = {c: len(sets(text[c[0] : sum(c)]) & held) / len(sets(text[c[0] : sum(c)])) for c in cuts}
        assert {k for k, _ in places} == {c for c, x in share.items() if x >= 0.8}


def test_language_of_long_texts_only_is_learned(spark):
    texts = [(1, words(1, 9000, "abcde"), "aa"), (2, words(2, 9000, "vwxyz"), "zz"), (3, words(3, 40, "vwxyz"), None), (4, words(4, 40, "abcde"), None)]
    docs = spark.createDataFrame(texts, "doc_id int, text string, lang string")
    found = language.identify(docs, language.fit(docs.where("lang is not null")))
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {1: "aa", 2: "zz", 3: "zz", 4: "aa"}


def test_streams_join_words_with_one_space():
    data, bounds = language_model.streams(pa.array(["  A  b\n", None, "", "c"]))
    assert data.tobytes() == b"\na b\n" + b"\n\n" * 2 + b"\nc\n" and bounds.tolist() == [0, 5, 7, 9, 12]


def test_hashing_words_of_many_texts_takes_little_memory():
    batch = pa.RecordBatch.from_pydict({"text": [f"{i} " + "a few words of text " * 100 for i in range(4000)]})
    tracemalloc.start()
    for part in slices(batch, "text"):
        word_hashes(*text_bytes(part.column("text")))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30_000_000
