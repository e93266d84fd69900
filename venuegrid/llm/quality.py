"""Quality classifier: votes of the nearest labelled texts in a latent-semantic space.

The terms of a text are its character patterns (three successive character
kinds: letters, capitals, digits, blanks, marks) and its immediately repeated
words, which separate prose from lists, shouting, symbol noise and loops in any
language. A singular value decomposition of labelled texts gives the latent
space. Every document is compared with all labelled vectors, in blocks, and the
most similar ones vote with their cosine as weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegrid.llm.frames import remainder, smallest_hashes, table, with_arrow_columns
from venuegrid.llm.textarrays import text_bytes, word_hashes

SAMPLE_PER_LABEL = 1500
"""Labelled documents taken of each label."""
DIMENSIONS = 24
NEIGHBOURS = 15
BLOCK = 512
"""Documents described and compared with all labelled vectors at once, which bounds the memory for short texts."""
ACCEPTED = 0.7
"""Score from which a document counts as good."""

_KINDS = 9
_KIND = np.full(256, 8, dtype=np.int32)
_KIND[128:] = _KIND[ord("a") : ord("z") + 1] = 0
_KIND[ord("A") : ord("Z") + 1] = 1
_KIND[ord("0") : ord("9") + 1] = 2
_KIND[[0x20, 0x09]] = 3
_KIND[0x0A : 0x0E] = 4
_KIND[[ord(c) for c in ".,;:'\"()-"]] = 5
_KIND[[ord(c) for c in "!?"]] = 6
_KIND[ord("|")] = 7
PATTERNS = _KINDS**3
TERMS = PATTERNS + 2
"""Character patterns, repeated words, and one constant that marks short texts."""


def term_counts(texts: pa.Array) -> np.ndarray:
    """How often each term occurs in each text, one row per text."""
    data, bounds = text_bytes(texts)
    rows = len(bounds) - 1
    counts = np.zeros((rows, TERMS), dtype=np.int32)
    kinds = _KIND[data]
    if len(data) > 2:
        code = (kinds[:-2] * _KINDS + kinds[1:-1]) * _KINDS + kinds[2:]
        owner = np.repeat(np.arange(rows, dtype=np.int32), np.diff(bounds))
        inside = owner[:-2] == owner[2:]
        cells = np.bincount(owner[:-2][inside] * PATTERNS + code[inside], minlength=rows * PATTERNS)
        counts[:, :PATTERNS] = cells.reshape(rows, PATTERNS)
    words, first = word_hashes(data, bounds)
    owner = np.repeat(np.arange(rows), np.diff(first))
    again = np.flatnonzero((words[1:] == words[:-1]) & (owner[1:] == owner[:-1])) if len(words) else []
    counts[:, -2] = 5 * np.bincount(owner[again], minlength=rows)
    counts[:, -1] = 3
    return counts


def shares_of(counts: np.ndarray) -> np.ndarray:
    """Square root of the share of each term in each text, so that every row has length 1."""
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


class LabelledSpace:
    """Latent-semantic vectors of labelled texts, given by their term counts, with the projection that makes them."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray):
        shares = shares_of(counts)
        used = (shares > 0).sum(axis=0)
        self.weights = np.log1p(len(shares) / (1 + used))
        _, _, axes = np.linalg.svd(shares * self.weights, full_matrices=False)
        self.axes = axes[:DIMENSIONS].T
        self.vectors = self.project(shares)
        self.labels = labels.astype(float)

    def project(self, shares: np.ndarray) -> np.ndarray:
        placed = (shares * self.weights) @ self.axes
        return (placed / np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-12)).astype(np.float32)

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Share of the neighbours' weight that label 1 has, 0 to 1."""
        k = min(NEIGHBOURS, len(self.labels))
        votes = [np.zeros(0)]
        for i in range(0, len(texts), BLOCK):
            cosines = self.project(shares_of(term_counts(texts.slice(i, BLOCK)))) @ self.vectors.T
            near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-6)
            votes.append((weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1))
        return np.clip(np.concatenate(votes), 0, 1)


def fit(df: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality") -> LabelledSpace | None:
    """Place an even sample of labelled documents, the same number of each label; None without any.

    Only the term counts of the sample leave the tasks, so their size does not follow the length of the texts.
    """
    marked = labels.select(F.col(key).alias("sample_id"), F.col(label).alias("label")).where("label is not null and sample_id is not null")
    keys = smallest_hashes(marked, "label", "sample_id", SAMPLE_PER_LABEL)
    chosen = marked.withColumn("sample_key", F.xxhash64("sample_id")).join(F.broadcast(keys), ["label", "sample_key"])
    chosen = chosen.select("sample_id", "label").distinct()
    rows = df.select(F.col(key).alias("sample_id"), F.coalesce(text, F.lit("")).alias("sample_text"))
    sample = rows.join(F.broadcast(chosen), "sample_id").select("label", "sample_text").orderBy("label", "sample_text")
    found = with_arrow_columns(sample, "sample_text", "counts array<int>", lambda t: [list(term_counts(t))], drop=("sample_text",)).toArrow()
    if not found.num_rows:
        return None
    counts = found.column("counts").combine_chunks().flatten().to_numpy().reshape(-1, TERMS)
    return LabelledSpace(counts, found.column("label").to_numpy())


def classify(df: DataFrame, space: LabelledSpace | None, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``score`` and ``predicted`` to each row; without labelled texts every score is 0.5.

    Null texts are scored as empty ones. New columns replace old ones of the same name.
    """
    shared = df.sparkSession.sparkContext.broadcast(space)

    def vote(texts: pa.Array):
        score = np.full(len(texts), 0.5) if shared.value is None else shared.value.vote(texts)
        return [pa.array(score), pa.array((score >= ACCEPTED).astype(np.int32))]

    return with_arrow_columns(df, text, "score double, predicted int", vote, drop)


def fit_on_labels(spark: SparkSession, docs: DataFrame, raw_dir: str) -> LabelledSpace | None:
    """The labelled space of the ``labels`` table, without the quarter of rows that is held out."""
    labels = table(spark, raw_dir, "labels")
    return fit(docs, labels.where(remainder("doc_id", 4) != 2))


def classify_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs = table(spark, raw_dir, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 4) == 2
    found = classify(docs.withColumn("held_out", held_out), fit_on_labels(spark, docs, raw_dir), drop=("text",))
    return found.select("doc_id", "held_out", "score", "predicted")
