"""Spelling variants against brute force, on made-up words."""

import random
import re
from collections import Counter
from zlib import crc32

from venuegrid.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one edit turns ``a`` into ``b``, tried out at every place."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(counts, least_length):
    counts = {w: n for w, n in counts.items() if len(w) >= least_length and n >= 5}
    form, n_near = {}, {}
    for w, n in counts.items():
        others = sorted((-counts[x], x) for x in counts if near(w, x))
        n_near[w] = len(others)
        form[w] = others[0][1] if others and -others[0][0] >= 5 * n else None
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, n, n_near[w], counts.get(form[w])


def rows(df):
    return sorted(tuple(r) for r in df.select("word", "form", "root", "n", "n_near", "form_n").collect())


def order(found):
    return sorted(found, key=lambda r: r[0])


def test_equals_brute_force_with_crowded_halves(spark):
    r = random.Random(2)
    counts = {}
    for _ in range(1500):
        word = r.choice(["", "aaa", "abab"]) + "".join(r.choices("abß", k=r.randint(2, 8))) + r.choice(["", "aaaa"])
        counts[word] = r.choice([1, 5, 5, 6, 30, 200, 5000])
    counts |= {"x" * 50_000: 9, "x" * 50_001: 90, "𝒳bcdef": 7, "bcdef": 50, "𝒴bcdef": 7}
    df = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long")
    assert rows(spelling.group_variants(df)) == order(brute_force(counts, 6))
    assert rows(spelling.group_variants(df, least_length=2)) == order(brute_force(counts, 2))
    assert rows(spelling.group_variants(df.limit(0))) == []


def test_words_of_documents_with_slips(spark):
    r = random.Random(3)
    words = ["Straße", "ÉCOLE", "naïveté", "Zürich", "letters", "a", "×÷", "don't", "l2"]
    docs = [(i, " ".join(r.choices(words, k=200)), "clash") for i in range(60)] + [(90, None, ""), (91, "", ""), (None, "letters " * 9, "")]
    df = spark.createDataFrame(docs + docs[:2], "doc_id long, text string, word string").repartition(4)
    plain, slipped = Counter(), Counter()
    for i, text, _ in docs + docs[:2]:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for word in re.findall("[A-Za-zÀ-ÿ]+", lower):
            plain[word] += 1
            h = crc32(f"{'' if i is None else i}:{word}".encode())
            slipped[word if h % 7 else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    assert {r["word"]: r["n"] for r in spelling.count_words(df).collect()} == plain
    assert {r["word"]: r["n"] for r in spelling.count_words(df, slip_one_in=7).collect()} == slipped
