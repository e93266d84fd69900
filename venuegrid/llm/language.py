"""Language identification by cross-parsing against labelled text.

Each language owns a suffix automaton of sample text. A document is read
greedily: a phrase is the longest stretch that occurs in the sample, then the
next phrase begins. The language whose sample explains the document in the
fewest phrases per symbol wins; on equal counts the one with the longer phrases.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegrid.llm.frames import remainder, smallest_hashes, table, with_arrow_columns
from venuegrid.llm.textarrays import text_bytes, windows

SAMPLE_TEXTS = 40
"""Texts taken per language."""
SAMPLE_TEXT_CHARS = 2_000
"""Characters taken from each of them, from any place in a longer one."""
SAMPLE_BYTES = 20_000
"""Bytes of text that an automaton holds per language."""
WINDOW = 256
"""Texts are parsed in stretches of this many bytes, side by side; a phrase ends with its stretch."""

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = 0x20
_FOLD[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton whose paths from state 0 spell every part of ``text``."""
    step: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for c in text:
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(step)
                step.append(dict(step[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                link[q] = link[new] = copy
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
        last = new
    return step


class CrossParser:
    """The automata of several languages in one transition table."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        folded = [_FOLD[np.frombuffer(samples[x], dtype=np.uint8)] for x in self.languages]
        known = np.unique(np.concatenate([*folded, np.zeros(0, np.uint8)]))
        self.symbol = np.full(256, len(known), dtype=np.int32)
        self.symbol[known] = np.arange(len(known))
        self.symbol = self.symbol[_FOLD]
        self.width = len(known) + 1
        tables, self.roots, size = [], [], 0
        for text in folded:
            steps = suffix_automaton(self.symbol[text].tolist())
            own = np.full((len(steps), self.width), -1, dtype=np.int32)
            for i, row in enumerate(steps):
                own[i, list(row)] = [size + t for t in row.values()]
            tables.append(own)
            self.roots.append(size)
            size += len(steps)
        self.steps = np.concatenate(tables).reshape(-1) if tables else np.zeros(0, np.int32)

    def parse(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of each text by language, and the sum of their squared lengths."""
        starts, sizes, owner = windows(bounds, WINDOW)
        symbols = self.symbol[data]
        root = np.array(self.roots, dtype=np.int32)[:, None]
        state = np.repeat(root, len(starts), axis=1)
        phrases = np.ones(state.shape, dtype=np.int32)
        began = np.zeros(state.shape, dtype=np.int32)
        squares = np.zeros(state.shape, dtype=np.int64)
        for k in range(int(sizes[0]) if len(sizes) else 0):
            n = int(np.searchsorted(-sizes, -k, side="left"))
            s = symbols[starts[:n] + k]
            after = self.steps[state[:, :n] * self.width + s]
            ended = after < 0
            lang, place = np.nonzero(ended)
            if len(lang):
                fresh = self.steps[root[lang, 0] * self.width + s[place]]
                after[lang, place] = np.where(fresh < 0, root[lang, 0], fresh)
                inside = began[lang, place] < k
                squares[lang, place] += (k - began[lang, place]).astype(np.int64) ** 2
                phrases[lang, place] += inside
                began[lang, place] = k
            state[:, :n] = after
        squares += (sizes - began).astype(np.int64) ** 2
        total = lambda x: np.stack([np.bincount(owner, weights=row, minlength=len(bounds) - 1) for row in x])
        return total(phrases), total(squares)


def fit(df: DataFrame, text: str = "text", language: str = "lang") -> CrossParser:
    """Build the automata from an even sample of the distinct labelled texts."""
    start = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - SAMPLE_TEXT_CHARS, F.lit(0)) + 1).cast("int") + 1
    stretch = F.substring(F.col(text), start, F.lit(SAMPLE_TEXT_CHARS))
    rows = df.select(F.col(language).alias("language"), stretch.alias("sample_text")).where(F.col("sample_text").rlike(r"\p{L}"))
    keys = smallest_hashes(rows, "language", "sample_text", SAMPLE_TEXTS)
    sample = (
        rows.withColumn("sample_key", F.xxhash64("sample_text"))
        .join(F.broadcast(keys), ["language", "sample_key"])
        .groupBy("language", "sample_key")
        .agg(F.min("sample_text").alias("sample_text"))
        .orderBy("language", "sample_key")
        .collect()
    )
    texts: dict[str, bytes] = {}
    for r in sample:
        held = texts.get(r["language"], b"")
        texts[r["language"]] = held + r["sample_text"].encode()[: max(0, SAMPLE_BYTES - len(held))] + b" "
    return CrossParser(texts)


def identify(df: DataFrame, parser: CrossParser, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row.

    ``score`` is the share of phrases that the winner saves over the runner-up
    (1 without a runner-up). Null texts, texts without a letter, and all texts
    when no language was learned give ``und`` and 0. New columns replace old ones of the same name.
    """
    shared = df.sparkSession.sparkContext.broadcast(parser)

    def predict(texts: pa.Array):
        p = shared.value
        if not p.languages:
            return [pa.array(["und"] * len(texts)), pa.array([0.0] * len(texts))]
        phrases, squares = p.parse(*text_bytes(texts))
        order = np.lexsort((-squares, phrases), axis=0)
        best = order[0]
        columns = np.arange(phrases.shape[1])
        least = phrases[best, columns]
        score = np.ones(len(columns))
        if len(order) > 1:
            score = 1 - least / np.maximum(phrases[order[1], columns], 1)
        names = np.array(p.languages, dtype=object)[best]
        return [pa.array(names, pa.string()), pa.array(score)]

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = with_arrow_columns(df.withColumn("_lettered", lettered), text, "lang_pred string, score double", predict, drop)
    return found.withColumns(
        {
            "lang_pred": F.when(F.col("_lettered"), F.col("lang_pred")).otherwise("und"),
            "score": F.when(F.col("_lettered"), F.col("score")).otherwise(0.0),
        }
    ).drop("_lettered")


def identify_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, raw_dir, "documents").select("doc_id", "text", "lang")
    held_out = remainder("doc_id", 3) == 1
    parser = fit(docs.where(~held_out))
    found = identify(docs.select("doc_id", "text", held_out.alias("held_out")), parser, drop=("text",))
    return found.select("doc_id", "held_out", "lang_pred", "score")
