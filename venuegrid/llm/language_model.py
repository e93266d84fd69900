"""Language-model scores: prediction by partial matching over bytes, with a word-count baseline.

Texts are read as word sequences: A-Z lower-cased, one space between words and
an end mark. The corpus gives the counts of every byte after every context of
up to ``ORDER`` bytes. A byte unseen in the longest known context escapes to the
next shorter one, where the symbols already ruled out are excluded.

A byte that follows a context also follows the context's shorter end, so what an
escape excludes needs only the counts one step shorter. One join thus turns the
counts into the cost of every byte seen in a context and of leaving that context.

The baseline is the smoothed unigram model of the same words. Words and contexts
are treated alike: counts of all of them stay distributed, only the most frequent
ones, of bounded number, are shipped to the tasks, and the rest are joined. How
many are shipped doesn't change a score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuegrid.llm.frames import remainder, table, with_arrow_columns
from venuegrid.llm.textarrays import _LOWER, _SPACE, lists, slices, text_bytes, word_hashes, word_spans
from venuegrid.session import materialize

ORDER = 5
"""Bytes of context, 6 at most."""
MAX_SHIPPED_RUNS = 1 << 21
"""Every task holds the costs of the most frequent contexts, up to this number of seen bytes in all."""
MAX_SHIPPED_WORDS = 1 << 17
"""Words whose counts every task holds."""

EDGE = 0x0A
END_WORD = 0
"""Stands for the end mark among word hashes."""


def streams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text as an edge mark, its words with one space between them, and an end mark."""
    data, bounds = text_bytes(texts)
    starts, _, first = word_spans(data, bounds)
    kept = ~_SPACE[data]
    heads = np.zeros(len(starts) + 1, dtype=bool)
    heads[first] = True
    kept[starts[~heads[:-1]] - 1] = True
    position = np.concatenate([[0], np.cumsum(kept)])
    symbols = np.where(_SPACE[data], 0x20, _LOWER[data])[kept]
    symbols[symbols == 0] = 1
    sizes = np.diff(position[bounds]) + 2
    new = np.zeros(len(sizes) + 1, dtype=np.int64)
    np.cumsum(sizes, out=new[1:])
    out = np.full(new[-1], EDGE, dtype=np.uint8)
    inner = np.ones(len(out), dtype=bool)
    inner[new[:-1]] = inner[new[1:] - 1] = False
    out[inner] = symbols
    return out, new


def runs(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the streams with up to ``order`` bytes before it as one number (0 for edge marks), and where texts start."""
    symbols, bounds = streams(texts)
    wide = symbols.astype(np.int64)
    age = np.arange(len(wide)) - np.repeat(bounds[:-1], np.diff(bounds))
    found = wide.copy()
    for k in range(1, order + 1):
        found[k:] += np.where(age[k:] >= k, wide[:-k] << (8 * k), 0)
    found[bounds[:-1]] = 0
    return found, bounds


def run_counts(df: DataFrame, text: str, order: int = ORDER) -> DataFrame:
    """Rows of (``size``, ``run``, ``n``): how often each byte follows each context of ``size`` bytes within texts."""

    def count(batches):
        for batch in batches:
            for part in slices(batch, text):
                found, _ = runs(part.column(text), order)
                kinds, n = np.unique(found[found > 0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(n)], names=["run", "n"])

    longest = df.select(text).mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    ends = F.array(*[
        F.when(F.shiftright("run", 8 * k) > 0, F.struct(F.lit(k).alias("size"), F.col("run").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("run")))
        for k in range(order + 1)
    ])
    return (
        longest.select("n", F.explode(ends).alias("end"))
        .where("end is not null")
        .groupBy("end.size", "end.run")
        .agg(F.sum("n").alias("n"))
    )


def context_costs(counts: DataFrame) -> DataFrame:
    """One row per context: ``context`` (a run that ends in 0), ``total``, ``leave`` and ``seen``.

    ``seen`` lists the bytes that follow the context, as ``run`` with its ``cost``,
    the log10 of its probability. Any other byte costs ``leave`` plus its cost in
    the next shorter context; below the empty context all bytes are equally likely.
    """
    context = F.col("run") - F.col("run").bitwiseAND(255)
    total = F.sum("n").over(Window.partitionBy("context"))
    shorter = F.col("run").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), 8 * F.col("size")) - 1)
    chances = counts.withColumns({"context": context, "shorter": shorter}).withColumn("total", total)
    chances = chances.withColumn("chance", (F.col("n") - 0.5) / F.col("total"))
    before = chances.select(F.col("run").alias("shorter"), F.col("chance").alias("before"))
    excluded = F.sum(F.coalesce("before", F.lit(1 / 256)))
    escape = F.count("*") / (2 * F.first("total"))
    return chances.join(before, "shorter", "left").groupBy("context").agg(
        F.first("total").alias("total"),
        F.log10(escape / F.greatest(1 - excluded, F.lit(1e-9))).alias("leave"),
        F.collect_list(F.struct("run", F.log10("chance").alias("cost"))).alias("seen"),
    )


def least_kept(df: DataFrame, n: str, most: int, size: Column | None = None) -> int:
    """The smallest power-of-two-step bound on ``n`` that at most ``most`` rows reach, each counted as ``size``."""
    level = F.floor(F.log2(F.col(n)) * 8).alias("level")
    held = 0
    bound = 1
    for r in sorted(df.groupBy(level).agg(F.sum(F.lit(1) if size is None else size).alias("rows"), F.min(n).alias("least")).collect(), reverse=True):
        held += r["rows"]
        if held > most:
            break
        bound = r["least"]
    else:
        return 1
    return bound if held > most and bound > 1 else (1 << 62)


class ByteModel:
    """The costs of the shipped contexts, in one hash table by run; ``whole`` if no context is left out."""

    def __init__(self, keys: np.ndarray, costs: np.ndarray, order: int = ORDER, whole: bool = True):
        self.order, self.whole = order, whole
        self.unseen = float(costs[keys == 0].sum()) - np.log10(256)
        keys, costs = keys[keys != 0], costs[keys != 0]
        bits = (2 * len(keys) + 1).bit_length()
        self.shift = np.uint64(64 - bits)
        self.keys, self.costs = np.zeros(1 << bits, dtype=np.int64), np.zeros(1 << bits, dtype=np.float32)
        at, left = self._first_place(keys), np.arange(len(keys))
        while len(left):
            free = left[self.keys[at[left]] == 0]
            self.keys[at[free]] = keys[free]
            left = left[self.keys[at[left]] != keys[left]]
            at[left] = (at[left] + 1) % len(self.keys)
        self.costs[at] = costs

    def _first_place(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The cost of each run, NaN where the table has none."""
        at = self._first_place(keys)
        held = self.keys[at]
        left = np.flatnonzero((held != keys) & (held != 0))
        while len(left):
            at[left] = (at[left] + 1) % len(self.keys)
            held = self.keys[at[left]]
            left = left[(held != keys[left]) & (held != 0)]
        return np.where(self.keys[at] == keys, self.costs[at], np.float32(np.nan))

    def measure(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cost of each run by the shipped contexts, and the size of the longest of them (``order`` if none is lacking)."""
        cost, known = np.zeros(len(found)), np.full(len(found), self.order, dtype=np.int64)
        left = np.flatnonzero(found)
        for k in range(self.order, -1, -1):
            run = found[left] & ((1 << 8 * (k + 1)) - 1)
            own = self.find(run)
            unseen = np.isnan(own)
            cost[left[~unseen]] += own[~unseen]
            left, run = left[unseen], run[unseen]
            if k:
                reaches = run >> 8 * k > 0
                left_context, place = self.find(run[reaches] & ~255), left[reaches]
                lacking = np.isnan(left_context)
                cost[place[~lacking]] += left_context[~lacking]
                known[place[lacking]] = k - 1
        cost[left] += self.unseen
        return cost, known


def fit(contexts: DataFrame, order: int = ORDER, most: int = MAX_SHIPPED_RUNS) -> tuple[ByteModel, DataFrame]:
    """The model of the most frequent contexts, and the rows of all others."""
    least = least_kept(contexts, "total", most, F.size("seen"))
    shipped = (F.col("total") >= least) | (F.col("context") == 0)
    found = contexts.where(shipped).select("context", "leave", "seen.run", "seen.cost").toArrow().combine_chunks()
    flat = lambda one, many: np.concatenate([found.column(one).to_numpy(), pc.list_flatten(found.column(many)).to_numpy()])
    return ByteModel(flat("context", "run"), flat("leave", "cost"), order, least == 1), contexts.where(~shipped)


def rest_of_costs(asked: DataFrame, contexts: DataFrame, order: int) -> DataFrame:
    """What contexts that aren't shipped add to the score of each ``_row``.

    ``asked`` has runs with the size of their longest shipped context above
    their bytes, how often the row has them, and their cost by shipped contexts.
    """
    ends = [
        F.when(
            (F.shiftright("run", 56) < k) & (F.shiftright(F.col("run").bitwiseAND((1 << 56) - 1), 8 * k) > 0),
            F.struct(F.lit(k).alias("size"), F.col("run").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("end")),
        )
        for k in range(1, order + 1)
    ]
    wanted = asked.select("*", F.explode(F.array_compact(F.array(*ends))).alias("e"))
    wanted = wanted.withColumn("context", F.col("e.end") - F.col("e.end").bitwiseAND(255))
    own = F.get(F.filter("seen", lambda s: s["run"] == F.col("e.end")), 0)["cost"]
    steps = F.array_sort(F.collect_list(F.struct("e.size", own.alias("own"), "leave")))
    full = F.aggregate("steps", F.col("cost"), lambda shorter, s: F.coalesce(s["own"], shorter + s["leave"]))
    found = wanted.join(contexts, "context").groupBy("_row", "run", "times", "cost").agg(steps.alias("steps"))
    return found.groupBy("_row").agg(F.sum(F.col("times") * (full - F.col("cost"))).alias("_rest"))


def word_counts(df: DataFrame, text: str) -> DataFrame:
    """How often each word occurs, as (``word``, ``n``) with the word's hash; every text adds one end mark."""

    def count(batches):
        for batch in batches:
            for part in slices(batch, text):
                words, _ = word_hashes(*text_bytes(part.column(text)))
                kinds, n = np.unique(words.view(np.int64), return_counts=True)
                kinds, n = np.append(kinds, END_WORD), np.append(n, part.num_rows)
                yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(n)], names=["word", "n"])

    return df.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _tally(values: np.ndarray, owner: np.ndarray, texts: int) -> list[tuple[np.ndarray, ...]]:
    """The distinct values of each text, where each first stands, and how often it occurs."""
    bounds = np.searchsorted(owner, np.arange(texts + 1))
    found = [np.unique(values[a:b], return_index=True, return_counts=True) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return [(kinds, first + a, n) for (kinds, first, n), a in zip(found, bounds, strict=False)]


def score(
    df: DataFrame,
    train: DataFrame,
    text: str = "text",
    drop: tuple[str, ...] = (),
    shipped_runs: int = MAX_SHIPPED_RUNS,
    shipped_words: int = MAX_SHIPPED_WORDS,
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` to each row.

    Null and empty texts are scored as the end mark alone. An empty corpus
    leaves every byte equally likely. New columns replace old ones of the same name.
    """
    spark = df.sparkSession
    counts = materialize(word_counts(train, text), purpose="words")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("kinds")).head()
    scale = total["n"] + 0.5 * (total["kinds"] + 1)
    least = least_kept(counts, "n", shipped_words)
    head = counts.where((F.col("n") >= least) | (F.col("word") == END_WORD)).orderBy("word").toArrow()
    contexts = context_costs(materialize(run_counts(train, text), purpose="runs"))
    model, rare_contexts = fit(materialize(contexts, purpose="contexts"), most=shipped_runs)
    shared = spark.sparkContext.broadcast((model, head.column("word").to_numpy(), head.column("n").to_numpy()))

    def measure(texts: pa.Array):
        model, common, n = shared.value
        words, first = word_hashes(*text_bytes(texts))
        words, sizes = words.view(np.int64), np.diff(first)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        at = np.minimum(np.searchsorted(common, words), max(len(common) - 1, 0))
        held = common[at] == words if len(common) else np.zeros(len(words), bool)
        end = n[common == END_WORD].sum()
        logs = np.log10((n + 0.5) / scale)
        base = np.bincount(owner[held], weights=logs[at[held]], minlength=len(sizes)) + np.log10((end + 0.5) / scale)
        known = np.bincount(owner[held], minlength=len(sizes)) + (end > 0)
        rare = _tally(words[~held], owner[~held], len(sizes))

        found, bounds = runs(texts, model.order)
        cost, longest = model.measure(found)
        asked = np.flatnonzero((longest < model.order) & (not model.whole))
        marked = found[asked] | (longest[asked] << 56)
        open_runs = _tally(marked, np.searchsorted(bounds, asked, side="right") - 1, len(sizes))
        return [
            pa.array(sizes + 1), pa.array(known), pa.array(base), pa.array(np.add.reduceat(cost, bounds[:-1])),
            lists([kinds for kinds, _, _ in rare], pa.int64()), lists([n for _, _, n in rare], pa.int64()),
            lists([kinds for kinds, _, _ in open_runs], pa.int64()), lists([n for _, _, n in open_runs], pa.int64()),
            lists([cost[asked[i]] for _, i, _ in open_runs], pa.float64()),
        ]

    added = (
        "n_tokens long, n_known long, base_score double, score double, _words array<long>, _word_times array<long>, "
        "_runs array<long>, _run_times array<long>, _run_costs array<double>"
    )
    measured = with_arrow_columns(df, text, added, measure, drop).withColumn("_row", F.monotonically_increasing_id())
    measured = materialize(measured, purpose="scores")
    rare = measured.select("_row", F.explode(F.arrays_zip("_words", "_word_times")).alias("w"))
    seen = F.coalesce("n", F.lit(0))
    times = F.col("w._word_times")
    found = (
        rare.join(counts.where(F.col("n") < least), F.col("w._words") == F.col("word"), "left")
        .groupBy("_row")
        .agg(
            F.sum(times * F.log10((seen + 0.5) / scale)).alias("_rare_score"),
            F.sum(F.when(seen > 0, times).otherwise(0)).alias("_rare_known"),
        )
    )
    asked = measured.select("_row", F.explode(F.arrays_zip("_runs", "_run_times", "_run_costs")).alias("r"))
    asked = asked.select("_row", F.col("r._runs").alias("run"), F.col("r._run_times").alias("times"), F.col("r._run_costs").alias("cost"))
    rows = measured.drop("_words", "_word_times", "_runs", "_run_times", "_run_costs").join(found, "_row", "left")
    if not model.whole:
        rows = rows.join(rest_of_costs(asked, rare_contexts, model.order), "_row", "left")
        rows = rows.withColumn("score", F.col("score") + F.coalesce("_rest", F.lit(0.0)))
    return rows.withColumns(
        {
            "n_known": F.col("n_known") + F.coalesce("_rare_known", F.lit(0)),
            "base_score": F.col("base_score") + F.coalesce("_rare_score", F.lit(0.0)),
            "train_tokens": F.lit(total["n"]).cast("long"),
        }
    ).drop("_row", "_rare_score", "_rare_known", "_rest")


def score_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Model and baseline scores of every document, learned from four fifths of them."""
    docs = table(spark, raw_dir, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 5) == 1
    scored = score(docs.withColumn("held_out", held_out), docs.where(~held_out), drop=("text",))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
