"""Benchmark decontamination: size-partitioned MinHash containment search.

Test items are short and documents long, so whole-text signatures would never
match. Items are partitioned by size; for each partition a document is seen
through sliding windows somewhat longer than its items, whose MinHash values are
minima over small blocks of shingles, computed once for all partitions. A window
that shares a minimum with an item makes it a candidate, and the item's exact
shingle containment in the document decides. The shortest items keep all their
hashes instead of minima, so none of them is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegrid.llm.frames import table, with_arrow_columns
from venuegrid.llm.textarrays import mix, shingles, text_bytes, word_hashes

WIDTH = 5
CONTAINED = 0.8
HASHES = 48
"""MinHash functions; at least a fifth of window and item is common if the item is contained, so a miss has odds below 1 in 10,000."""
BLOCK = 16
"""Shingles per block."""
ITEMS_PER_PASS = 200_000
"""Test items that a task holds at once; larger benchmarks take several passes."""

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


class ItemIndex:
    """Signatures and shingle sets of test items, by size partition."""

    def __init__(self, keys: list, texts: pa.Array):
        sets = list(shingles(*word_hashes(*text_bytes(texts)), WIDTH))
        held = [i for i, s in enumerate(sets) if len(s)]
        self.keys = [keys[i] for i in held]
        self.sets = [sets[i] for i in held]
        sizes = np.array([len(s) for s in self.sets])
        part = np.ceil(np.log2(np.maximum(sizes, BLOCK))).astype(int) if len(sizes) else sizes
        short = np.flatnonzero(sizes <= BLOCK)
        part[short] = 0
        #: All shingles of the items that have no more than a block of them, sorted, each with its item.
        self.short = np.concatenate([*[self.sets[i] for i in short], np.zeros(0, np.uint64)])
        order = np.argsort(self.short, kind="stable")
        self.short, self.short_items = self.short[order], np.repeat(short, sizes[short])[order]
        self.short_marks = np.zeros(1 << 20, dtype=bool)
        self.short_marks[self.short & np.uint64(0xFFFFF)] = True
        #: For each partition: blocks per window, and by hash function the sorted minima with their items.
        self.partitions = []
        for p in np.unique(part[part > 0]):
            items = np.flatnonzero(part == p)
            minima = np.array([[(self.sets[i] * f).min() for i in items] for f in _FACTORS])
            order = np.argsort(minima, axis=1, kind="stable")
            marks = np.zeros((HASHES, 1 << 16), dtype=bool)
            for k in range(HASHES):
                marks[k, minima[k] & np.uint64(0xFFFF)] = True
            self.partitions.append((1 + -(-(1 << int(p)) // BLOCK), np.take_along_axis(minima, order, axis=1), items[order], marks))

    def search(self, words: np.ndarray, first: np.ndarray) -> dict[int, set[int]]:
        """Candidate items of each text."""
        joined = np.zeros(max(len(words) - WIDTH + 1, 0), dtype=np.uint64)
        for k in range(WIDTH):
            joined = mix(joined + words[k : k + len(joined)] * np.uint64(0x9E3779B97F4A7C15 + 2 * k))
        sizes = np.maximum(np.diff(first) - WIDTH + 1, 0)
        found: dict[int, set[int]] = {}
        hits = np.flatnonzero(self.short_marks[joined & np.uint64(0xFFFFF)])
        text = np.searchsorted(first, hits, side="right") - 1
        whole = hits < (first[:-1] + sizes)[text]
        hits, text = hits[whole], text[whole]
        low, high = (np.searchsorted(self.short, joined[hits], side=side) for side in ("left", "right"))
        for i, a, b in np.unique(np.stack([text, low, high], axis=1)[high > low], axis=0).tolist():
            found.setdefault(i, set()).update(self.short_items[a:b].tolist())
        counts = -(-sizes // BLOCK)
        owner = np.repeat(np.arange(len(sizes)), counts)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        if not len(owner):
            return found
        starts = first[owner] + place * BLOCK
        ends = np.minimum(starts + BLOCK, (first[:-1] + sizes)[owner])
        edges = np.append(np.stack([starts, ends], axis=1).reshape(-1), len(joined))
        joined = np.append(joined, np.uint64(0xFFFFFFFFFFFFFFFF))
        for k, factor in enumerate(_FACTORS):
            blocks = np.minimum.reduceat(joined * factor, edges[:-1])[::2]
            for length, minima, items, marks in self.partitions:
                window = blocks.copy()
                for step in range(1, min(length, int(counts.max()))):
                    same = owner[:-step] == owner[step:]
                    window[:-step] = np.where(same, np.minimum(window[:-step], blocks[step:]), window[:-step])
                hits = np.flatnonzero(marks[k][window & np.uint64(0xFFFF)])
                low = np.searchsorted(minima[k], window[hits], side="left")
                high = np.searchsorted(minima[k], window[hits], side="right")
                for h, a, b in zip(hits[high > low], low[high > low], high[high > low], strict=True):
                    found.setdefault(int(owner[h]), set()).update(items[k, a:b].tolist())
        return found

    def contained(self, texts: pa.Array) -> list[list[tuple]]:
        """For each text the items it holds, with the share of their shingles found."""
        words, first = word_hashes(*text_bytes(texts))
        found = self.search(words, first)
        out: list[list[tuple]] = [[] for _ in range(len(texts))]
        short = np.flatnonzero((np.diff(first) < WIDTH) & (np.diff(first) > 0))
        for i in {*found, *short.tolist()}:
            own = next(shingles(words[first[i] : first[i + 1]], np.array([0, first[i + 1] - first[i]]), WIDTH))
            items = found.get(i) or [j for j, s in enumerate(self.sets) if len(s) == 1 and s[0] == own[0]]
            for j in sorted(items):
                share = np.isin(self.sets[j], own, assume_unique=True).mean()
                if share >= CONTAINED:
                    out[i].append((self.keys[j], float(share)))
        return out


def find_leaks(df: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add ``leaks`` to each row: the test items it contains, as an array of (``item``, ``share``).

    An item is contained if 80 % of its five-word shingles (A-Z lower-cased)
    occur in the text. Items and texts of fewer than five words count as one
    shingle; empty or null ones match nothing. A column named ``leaks`` is replaced.
    """
    kind = items.schema[item_key].dataType.simpleString()
    held = items.select(F.col(item_key).alias("key"), F.col(item_text).alias("text")).where("text is not null")
    passes = -(-held.count() // ITEMS_PER_PASS)
    added = f"leaks array<struct<item:{kind},share:double>>"
    out = df.withColumn("leaks", F.array().cast(added.removeprefix("leaks ")))
    for number in range(passes):
        part = held.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).toArrow()
        index = df.sparkSession.sparkContext.broadcast(ItemIndex(part.column("key").to_pylist(), part.column("text").combine_chunks()))

        def run(texts: pa.Array, index=index):
            rows = [[{"item": k, "share": s} for k, s in found] for found in index.value.contained(texts)]
            return [rows]

        before = out.withColumnRenamed("leaks", "_before")
        out = with_arrow_columns(before, text, added, run).withColumn("leaks", F.concat("_before", "leaks")).drop("_before")
    return out


def leaked_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    docs = table(spark, raw_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, table(spark, raw_dir, "benchmark")).select("doc_id", F.explode("leaks").alias("leak"))
    return found.select("doc_id", F.col("leak.item").alias("item_id"), F.col("leak.share").alias("containment"))
