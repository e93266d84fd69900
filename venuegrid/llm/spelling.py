"""Spelling variants: frequent words that differ by one letter, each led to its usual form.

Two words differ by one inserted, deleted or replaced code point if their common prefix
and common suffix together reach the length of the longer word less one. Words are laid
out as padded matrices of code points, and blocks of words are compared all against all.
Only blocks that can hold such a pair meet: a single edit leaves the first or the last
half of the shorter word as it is, so words are dealt by either half. A half that very
many words share is cut into several blocks, and each of these meets each other one.
"""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegrid.llm.frames import table
from venuegrid.session import materialize

LETTERS = re.compile("[a-zÀ-ÿ]+")
"""Words, once A-Z are lower-cased."""
LEAST_LENGTH = 6
LEAST_COUNT = 5
RATIO = 5
"""How much more frequent the form of a word must be."""
SLIP_ONE_IN = 199
"""One in so many words of a document has a letter taken out when slips are made."""
HELD_WORDS = 1 << 19
"""Distinct words that a task counts before it sends them on."""
BLOCK = 512
"""Words of a block."""
BLOCK_LETTERS = 1 << 20
"""Code points of a block's matrix; very long words come in smaller blocks."""


def _with_slip(word: str, prefix: int, one_in: int) -> str:
    """The word, or for one in ``one_in`` checksums the word without one of its letters."""
    checksum = crc32(word.encode(), prefix)
    if checksum % one_in:
        return word
    place = checksum % len(word)
    return word[:place] + word[place + 1 :]


def count_words(df: DataFrame, text: str = "text", key: str = "doc_id", slip_one_in: int | None = None) -> DataFrame:
    """How often each word occurs (``word``, ``n``), A-Z lower-cased.

    With ``slip_one_in`` a known share of typing slips is put in, chosen by the
    checksum of key and word. Null texts have no words; a null key counts as empty.
    """

    def sent(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())})

    def run(batches):
        counts = Counter()
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            for name, content in zip(batch.column("key").to_pylist(), texts, strict=True):
                found = LETTERS.findall((content.as_py() or b"").lower().decode())
                if slip_one_in is None:
                    counts.update(found)
                else:
                    prefix = crc32(f"{name}:".encode())
                    for word, n in Counter(found).items():
                        counts[_with_slip(word, prefix, slip_one_in)] += n
                if len(counts) >= HELD_WORDS:
                    yield sent(counts)
                    counts = Counter()
        if counts:
            yield sent(counts)

    rows = df.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: list[str], pad: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' code points from the left and from the right, padded, and their lengths."""
    lengths = np.array([len(w) for w in words])
    codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.int32)
    row = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    left = np.full((len(words), lengths.max()), -pad, dtype=np.int32)
    right = left.copy()
    left[row, place] = codes
    right[row, lengths[row] - 1 - place] = codes
    return left, right, lengths


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many columns from the first each row of ``a`` has in common with each row of ``b``."""
    same = np.ones((len(a), len(b)), dtype=bool)
    length = np.zeros((len(a), len(b)), dtype=np.int32)
    for k in range(min(a.shape[1], b.shape[1])):
        same &= a[:, k, None] == b[:, k]
        if not same.any():
            break
        length += same
    return length


def near_words(a: list[str], b: list[str], shorter: int, by_prefix: bool) -> np.ndarray:
    """Which words of ``a`` and ``b`` differ by one code point, as a matrix.

    Only pairs whose shorter word has ``shorter`` code points count, and only those that
    share its first half, or else those that share its last half and not the first.
    """
    (left_a, right_a, size_a), (left_b, right_b, size_b) = _letters(a, 1), _letters(b, 2)
    prefix = _common(left_a, left_b)
    half = shorter // 2
    longer = np.maximum(size_a[:, None], size_b)
    met = (np.minimum(size_a[:, None], size_b) == shorter) & (longer <= shorter + 1)
    met &= (prefix >= half) if by_prefix else (prefix < half)
    if not met.any():
        return met
    equal = (prefix == longer) & (size_a[:, None] == size_b)
    return met & ~equal & (prefix + _common(right_a, right_b) >= longer - 1)


def _best_near(block: pa.Table) -> pa.Table:
    """For each word of a pair of blocks: how many near words there are, and the first of them."""
    block = block.sort_by([("n", "descending"), ("word", "ascending")])
    words, counts = block.column("word").to_pylist(), block.column("n").to_numpy()
    side, own = block.column("by_prefix").to_numpy(), block.column("own").to_numpy()
    pair = block.column("pair")[0].as_py()
    shorter = block.column("shorter")[0].as_py()
    found = []
    for by_prefix in (True, False):
        rows = [np.flatnonzero((side == by_prefix) & (own == pair[k])) for k in ("first", "second")]
        if not all(map(len, rows)):
            continue
        near = near_words(*[[words[i] for i in r] for r in rows], shorter, by_prefix)
        ways = [(*rows, near)] if pair["first"] == pair["second"] else [(*rows, near), (*rows[::-1], near.T)]
        for ours, theirs, near in ways:
            some = np.flatnonzero(near.any(axis=1))
            best = theirs[near[some].argmax(axis=1)]
            found += zip([words[i] for i in ours[some]], near[some].sum(axis=1).tolist(), [words[i] for i in best], counts[best].tolist(), strict=True)
    columns = list(zip(*found, strict=True)) or [[]] * 4
    kinds = {"word": pa.string(), "n_near": pa.int64(), "near": pa.string(), "near_n": pa.int64()}
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))


def find_near(words: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """For each of the distinct words with a near one: ``n_near``, and the most frequent ``near`` with its ``near_n``.

    ``words`` holds ``word``, of ``least_length`` code points or more, and ``n``.
    """
    parts = 1 + words.count() // BLOCK
    length = F.length("word")
    halves = [
        F.struct(shorter.alias("shorter"), F.lit(side).alias("by_prefix"), cut("word", F.floor(shorter / 2).cast("int")).alias("half"))
        for shorter in (length, length - 1)
        for side, cut in ((True, F.left), (False, F.right))
    ]
    dealt = words.select("word", "n", F.explode(F.array(*halves)).alias("by")).where(F.col("by.shorter") >= least_length)
    cell = F.pmod(F.xxhash64("by.by_prefix", "by.half"), F.lit(parts))
    dealt = dealt.select("word", "n", "by.shorter", "by.by_prefix", cell.alias("cell"))
    sizes = dealt.groupBy("shorter", "cell").count()
    blocks = F.ceil(F.greatest(F.col("count") / BLOCK, F.col("count") * (F.col("shorter") + 1) / BLOCK_LETTERS))
    dealt = dealt.join(sizes.select("shorter", "cell", blocks.alias("blocks")), ["shorter", "cell"])
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("word"), "blocks"))
    pair = lambda i: F.struct(F.least("own", i).alias("first"), F.greatest("own", i).alias("second"))
    dealt = dealt.withColumn("pair", F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), pair)))
    found = dealt.groupBy("shorter", "cell", "pair").applyInArrow(_best_near, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.near", "best.near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the last; each turn doubles the steps taken.

    Forms grow more frequent at each step, so there is an end and few turns are needed.
    """
    links = materialize(forms.select("word", F.col("form").alias("root")), purpose="forms")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        moved = links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        links = materialize(moved, purpose="forms")


def group_variants(counts: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """Lead each word to its usual spelling.

    ``counts`` holds each ``word`` once, with its number of occurrences ``n``; words that
    are null, shorter or rarer than asked for take no part. Returns ``word``, ``form``
    (the most frequent near word, the first in code-point order on a tie, if it is
    ``ratio`` times as frequent, else null), ``root`` (the end of the forms, or the word
    itself), ``n``, ``n_near`` and ``form_n``.
    """
    chosen = (F.length("word") >= least_length) & (F.col("n") >= least_count)
    words = materialize(counts.select("word", "n").where(chosen), purpose="words")
    led = F.col("near_n") >= ratio * F.col("n")
    found = words.join(find_near(words, least_length), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(led, F.col("near")).alias("form"), F.when(led, F.col("near_n")).alias("form_n")
    )
    found = materialize(found, purpose="variants")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def variants_in_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, with one typing slip put into 199 words."""
    return group_variants(count_words(table(spark, raw_dir, "documents"), slip_one_in=SLIP_ONE_IN))
