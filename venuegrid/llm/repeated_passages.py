"""Passages that an earlier document already holds, found through a count-min sketch.

A passage is a window of successive words. To be sure that a window occurs in one
document only, it is enough that one phrase inside it does, so every window is filed
under its phrase of smallest hash. Neighbouring windows mostly share that phrase,
which leaves about one in five to be counted.

First pass: each task counts these phrases in a count-min sketch of fixed size whose
counters stop at two, and the sketches are merged. A merged counter is never below the
true count, so a window whose phrase it puts at one occurs once. Second pass: only the
other windows are grouped, by two hashes of all their words (96 bits), and each but
those of the smallest document id marks its words for removal. A task first settles
what its own documents repeat, so a passage that is everywhere is sent once by each
task. A full sketch lets more windows through to the second pass; the result is the
same.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuegrid.llm.frames import table
from venuegrid.llm.textarrays import mix, phrases, slices, text_bytes, word_hashes
from venuegrid.session import materialize

WORDS = 13
PHRASE = 6
CELLS = 1 << 27
"""Counters in each row of the sketch; a merged row takes an eighth of that in bytes."""
ROWS = 2
SEGMENT = 1 << 17
"""Bytes of a sketch that are merged at a time."""
HELD = 1 << 21
"""Windows that a task compares among its own documents before it sends them on."""
SHIPPED_SPANS = 2_000_000
"""Up to this many marked spans are sent to all tasks; beyond it they are joined by shuffling."""

_WINDOWS = "window long, check int, id long, row long, start int, length int"


def _filed(texts: pa.Array, words: int, phrase: int) -> tuple[np.ndarray, ...]:
    """Word hashes, each text's first word, and of each window: its first word, its text and the phrase it is filed under."""
    hashes, first = word_hashes(*text_bytes(texts), lower=False)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    least = phrases(hashes, phrase)
    covered, wanted = 1, words - phrase + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least = np.minimum(least[: len(least) - step], least[step:]) if len(least) > step else least[:0]
        covered += step
    starts = np.flatnonzero(owner[: len(least)] == owner[len(owner) - len(least) :])
    return hashes, first, starts, owner[starts], least[starts]


def _cells(filed: np.ndarray, row: int, cells: int) -> np.ndarray:
    return (mix(filed + np.uint64(row)) % np.uint64(cells)).astype(np.int64)


class Sketch:
    """Count-min rows whose counters stop at two, as one bit for "seen" and one for "seen again"."""

    def __init__(self, cells: int):
        self.cells = cells
        self.seen = np.zeros((ROWS, -(-cells // 8)), dtype=np.uint8)
        self.again = np.zeros_like(self.seen)

    def add(self, filed: np.ndarray) -> None:
        for row in range(ROWS):
            cell, count = np.unique(_cells(filed, row, self.cells), return_counts=True)
            byte, bit = cell >> 3, np.uint8(1) << (cell & 7).astype(np.uint8)
            repeated = (count > 1) | ((self.seen[row][byte] & bit) > 0)
            np.bitwise_or.at(self.seen[row], byte, bit)
            np.bitwise_or.at(self.again[row], byte[repeated], bit[repeated])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of one segment of all sketches."""
    seen = again = np.zeros(1, dtype=np.uint8)
    for batch in batches:
        for s, a in zip(batch.column("seen"), batch.column("again"), strict=True):
            s, a = (np.frombuffer(x.as_py(), dtype=np.uint8) for x in (s, a))
            again = again | a | (seen & s)
            seen = seen | s
        segment = batch.column("segment")[:1]
    yield pa.RecordBatch.from_arrays([segment, pa.array([again.tobytes()], pa.binary())], names=["segment", "again"])


def repeated_cells(df: DataFrame, text: str, words: int = WORDS, phrase: int = PHRASE, cells: int = CELLS) -> np.ndarray:
    """The merged sketch of all texts: the bits of cells that count two or more."""

    def count(batches):
        sketch = Sketch(cells)
        for batch in batches:
            for part in slices(batch, text):
                *_, owner, filed = _filed(part.column(text), words, phrase)
                if len(filed):
                    new = np.append(True, (filed[1:] != filed[:-1]) | (owner[1:] != owner[:-1]))
                    sketch.add(filed[new])
        seen, again = sketch.seen.reshape(-1), sketch.again.reshape(-1)
        for segment, start in enumerate(range(0, len(seen), SEGMENT)):
            if (part := seen[start : start + SEGMENT]).any():
                bits = [pa.array([x.tobytes()], pa.binary()) for x in (part, again[start : start + SEGMENT])]
                yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), *bits], names=["segment", "seen", "again"])

    parts = df.select(text).mapInArrow(count, "segment int, seen binary, again binary")
    merged = parts.groupBy("segment").applyInArrow(_merged, "segment int, again binary").toArrow()
    found = np.zeros(ROWS * -(-cells // 8), dtype=np.uint8)
    for segment, bits in zip(merged.column("segment").to_pylist(), merged.column("again"), strict=True):
        part = np.frombuffer(bits.as_py(), dtype=np.uint8)
        found[segment * SEGMENT : segment * SEGMENT + len(part)] = part
    return found.reshape(ROWS, -1)


def settle(window, check, ids, rows, start) -> Iterator[np.ndarray]:
    """Compare windows with each other, as the columns of ``_WINDOWS``.

    Those of a larger id than the smallest are joined to spans of successive
    starts, with a length; the others have the length 0 and are still open.
    """
    order = np.lexsort((ids, check, window))
    w, c, i = window[order], check[order], ids[order]
    new = np.append(True, (w[1:] != w[:-1]) | (c[1:] != c[:-1]))
    later = i > i[new][np.cumsum(new) - 1]
    still = order[~later]
    known = order[later]
    known = known[np.lexsort((start[known], rows[known]))]
    r, s = rows[known], start[known]
    head = np.flatnonzero(np.append(True, (r[1:] != r[:-1]) | (s[1:] != s[:-1] + 1))) if len(known) else known
    length = np.diff(np.append(head, len(known)))
    known = known[head]
    # A settled span has a key of its own, so that spans are not gathered.
    own = mix(rows[known].view(np.uint64) + start[known].astype(np.uint64)).view(np.int64)
    yield np.concatenate([window[still], own])
    yield np.concatenate([check[still], np.zeros(len(known), np.int32)])
    for column in (ids, rows, start):
        yield np.concatenate([column[still], column[known]])
    yield np.concatenate([np.zeros(len(still), np.int32), length.astype(np.int32)])


def _suspected(df: DataFrame, again: np.ndarray, words: int, phrase: int, cells: int) -> DataFrame:
    """The windows that the sketch counts more than once."""
    shared = df.sparkSession.sparkContext.broadcast(again)
    names = [f.name for f in T.StructType.fromDDL(_WINDOWS)]

    def settled(held: list) -> pa.RecordBatch:
        columns = settle(*[np.concatenate(c) for c in zip(*held, strict=True)])
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    def run(batches):
        held, count = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first, starts, owner, filed = _filed(part.column("text"), words, phrase)
                likely = np.ones(len(filed), dtype=bool)
                for row in range(ROWS):
                    cell = _cells(filed, row, cells)
                    likely &= (shared.value[row][cell >> 3] >> (cell & 7).astype(np.uint8) & 1) > 0
                starts, owner = starts[likely], owner[likely]
                if not len(starts):
                    continue
                window = phrases(hashes, words)[starts].view(np.int64)
                check = (phrases(mix(hashes + np.uint64(1)), words)[starts] >> np.uint64(33)).astype(np.int32)
                ids, rows = (part.column(c).to_numpy()[owner] for c in ("id", "row"))
                held.append((window, check, ids, rows, (starts - first[owner]).astype(np.int32)))
                count += len(starts)
                if count >= HELD:
                    yield settled(held)
                    held, count = [], 0
        if held:
            yield settled(held)

    return df.mapInArrow(run, _WINDOWS)


def _joined_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the touching spans of each row."""
    for batch in batches:
        joined = []
        for spans in batch.column("spans").to_pylist():
            flat = []
            for start, end in sorted((s["start"], s["end"]) for s in spans):
                if flat and start <= flat[-1]:
                    flat[-1] = max(end, flat[-1])
                else:
                    flat += [start, end]
            joined.append(flat)
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(joined, pa.list_(pa.int32()))], names=["row", "spans"])


def repeated_spans(df: DataFrame, words: int = WORDS, phrase: int = PHRASE, cells: int = CELLS) -> DataFrame:
    """For each ``row`` of (``id``, ``row``, ``text``) the bounds of its words that a smaller id holds too.

    ``spans`` lists starts and ends in turn, ascending. Rows that repeat nothing are left out.
    """
    suspected = _suspected(df, repeated_cells(df, "text", words, phrase, cells), words, phrase, cells)
    earlier = Window.partitionBy("window", "check").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = suspected.withColumn("least", F.first("id").over(earlier)).where("length > 0 or id > least")
    end = F.col("start") + F.greatest("length", F.lit(1)) + (words - 1)
    spans = later.groupBy("row").agg(F.collect_list(F.struct("start", end.alias("end"))).alias("spans"))
    return spans.mapInArrow(_joined_spans, "row long, spans array<int>")


def _without_spans(text: bytes | None, spans: list[int] | None) -> tuple[int, int, str]:
    """Number of words, number of removed ones, and the others joined by one space."""
    parts = (text or b"").split()
    keep = np.ones(len(parts), dtype=bool)
    for start, end in zip((spans or [])[::2], (spans or [])[1::2], strict=True):
        keep[start:end] = False
    return len(parts), int(len(parts) - keep.sum()), b" ".join(compress(parts, keep)).decode()


def drop_repeats(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    words: int = WORDS,
    phrase: int = PHRASE,
    cells: int = CELLS,
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` to each row.

    A word goes if one of the windows of ``words`` successive words that cover it
    also starts in a row of smaller ``key`` (an integer column). Words are parted by
    ASCII white space and compared as they are. What remains is joined by single
    spaces. Texts of fewer words lose nothing, and null texts count as empty. Rows
    without a key keep all words and take none from others; rows of equal key take
    none from each other. New columns replace old ones of the same name, and those
    in ``drop`` are not returned.
    """
    new = T.StructType.fromDDL("n_words long, n_removed long, kept_text string")
    gone = {f.name for f in new} | {d.lower() for d in drop}
    given = F.struct(*[c for c in df.columns if c.lower() not in gone]).alias("given")
    row = F.when(F.col(key).isNotNull(), F.xxhash64(key, text)).alias("row")
    packed = df.select(given, row, F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    known = packed.where("id is not null and text is not null").select("id", "row", "text")
    spans = materialize(repeated_spans(known, words, phrase, cells), purpose="repeats")
    if (spans.agg(F.sum(F.size("spans"))).head()[0] or 0) <= 2 * SHIPPED_SPANS:
        spans = F.broadcast(spans)
    marked = packed.join(spans, "row", "left").select("given", "text", "spans")

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text").cast(pa.large_binary()).to_pylist()
                found = [_without_spans(*x) for x in zip(texts, part.column("spans").to_pylist(), strict=True)]
                columns = [pa.array(c, k) for c, k in zip(zip(*found, strict=True), (pa.int64(), pa.int64(), pa.string()), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("given"), *columns], names=["given", *new.names])

    found = marked.mapInArrow(run, T.StructType([marked.schema["given"], *new.fields]))
    return found.select("given.*", *new.names)


def clean_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every document without passages of 13 words that a document of smaller id holds."""
    docs = table(spark, raw_dir, "documents").select("doc_id", "text")
    found = drop_repeats(docs, drop=("text",))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
