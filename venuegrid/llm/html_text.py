"""Main text of web pages: a linear-chain conditional random field over leaf blocks.

Each block is labelled as article text or not from its ancestors' tags and
names, its length, its links and its ending; the chain adds how labels follow
each other. The weights are fitted on labelled pages by gradient ascent on the
likelihood, and the best labelling of a page is found by the Viterbi algorithm.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegrid.llm.frames import table, with_arrow_columns
from venuegrid.llm.html_blocks import Block, blocks
from venuegrid.llm.labelled_pages import labelled_pages

STEPS = 300
RATE = 0.3
SHRINKAGE = 1e-4


def text_features(block: Block) -> tuple[str, ...]:
    """Features of a block's own text."""
    words = block.text.count(" ") + 1
    size = "few words" if words < 4 else "some words" if words < 25 else "many words"
    ending = "ends a sentence" if block.text[-1] in ".!?" else "open end"
    return ("any block", size, ending, *(("mostly links",) if 2 * block.linked > len(block.text) else ()))


class BlockLabeller:
    """Weights of the two-label chain: ``weights`` per feature for label 1, ``follow`` by previous and next label."""

    def __init__(self, pages: Iterable[tuple[str, set[str]]]):
        read = [(found, kept) for html, kept in pages if (found := blocks(html))]
        features = [[[*b.ancestors, *text_features(b)] for b in page] for page, _ in read]
        names = sorted({f for page in features for b in page for f in b})
        place = {f: i for i, f in enumerate(names)}
        longest = max(len(p) for p in features)
        held = np.zeros((len(read), longest, len(names)))
        gold = np.zeros((len(read), longest), dtype=int)
        real = np.zeros((len(read), longest))
        for i, (page, kept) in enumerate(read):
            for j, block in enumerate(page):
                held[i, j, [place[f] for f in features[i][j]]] = 1
                gold[i, j] = block.text in kept
                real[i, j] = 1
        weights, follow = np.zeros(len(names)), np.zeros((2, 2))
        pairs = np.zeros((2, 2))
        for a, b, r in zip(gold[:, :-1].ravel(), gold[:, 1:].ravel(), real[:, 1:].ravel(), strict=True):
            pairs[a, b] += r
        speed = [np.full_like(weights, 1e-8), np.full_like(follow, 1e-8)]
        for _ in range(STEPS):
            single, double = self._expected(held @ weights, follow, real)
            slope = np.einsum("ij,ijk->k", (gold - single) * real, held) / len(read) - SHRINKAGE * weights
            turn = (pairs - double) / len(read) - SHRINKAGE * follow
            for value, step, total in ((weights, slope, speed[0]), (follow, turn, speed[1])):
                total += step**2
                value += RATE * step / np.sqrt(total)
        self.weights = dict(zip(names, weights.tolist(), strict=True))
        self.known = frozenset(names)
        self.follow = follow.tolist()

    @staticmethod
    def _expected(scores: np.ndarray, follow: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of label 1 at each place, and the expected number of each pair of labels."""
        own = np.exp(np.clip(np.stack([np.zeros_like(scores), scores], axis=2), -30, 30))
        move = np.exp(follow)
        ahead, back = np.ones_like(own), np.ones_like(own)
        ahead[:, 0] = own[:, 0] / own[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, scores.shape[1]):
            step = (ahead[:, t - 1] @ move) * own[:, t]
            ahead[:, t] = np.where(real[:, t, None] > 0, step / step.sum(axis=1, keepdims=True), ahead[:, t - 1])
        double = np.zeros((2, 2))
        for t in range(scores.shape[1] - 2, -1, -1):
            after = own[:, t + 1] * back[:, t + 1]
            joint = ahead[:, t, :, None] * move * after[:, None, :]
            double += (joint / joint.sum(axis=(1, 2), keepdims=True) * real[:, t + 1, None, None]).sum(axis=0)
            step = after @ move.T
            back[:, t] = np.where(real[:, t + 1, None] > 0, step / step.sum(axis=1, keepdims=True), 1)
        both = ahead * back
        return both[..., 1] / both.sum(axis=2), double

    def label(self, page: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks."""
        (same, enter), (leave, stay) = self.follow
        sums: dict[frozenset[str], float] = {}
        no = yes = 0.0
        origins: list[tuple[bool, bool]] = []
        for i, block in enumerate(page):
            if block.ancestors not in sums:
                sums[block.ancestors] = sum(self.weights.get(f, 0.0) for f in block.ancestors)
            own = sums[block.ancestors] + sum(self.weights.get(f, 0.0) for f in text_features(block))
            if i:
                origins.append((yes + leave > no + same, yes + stay > no + enter))
                no, yes = max(no + same, yes + leave), max(no + enter, yes + stay) + own
            else:
                yes = own
        label = yes > no
        labels = [label]
        for from_no, from_yes in reversed(origins):
            label = from_yes if label else from_no
            labels.append(label)
        return labels[::-1][: len(page)]


@lru_cache(maxsize=1)
def trained_labeller() -> BlockLabeller:
    """The labeller fitted on the composed pages."""
    return BlockLabeller(labelled_pages())


def extract(df: DataFrame, html: str = "html", labeller: BlockLabeller | None = None, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``text``: the article blocks of each page, in page order, joined by one space.

    Null and empty pages, and pages without article text, give an empty text.
    A column named ``text`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(labeller or trained_labeller())

    def run(pages: pa.Array):
        model = shared.value
        texts = []
        for page in pages.to_pylist():
            found = blocks(page or "", model.known)
            texts.append(" ".join(b.text for b, kept in zip(found, model.label(found), strict=True) if kept) if found else "")
        return [pa.array(texts, pa.string())]

    return with_arrow_columns(df, html, "text string", run, drop)


def extract_pages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, raw_dir, "pages").select("page_id", "url", "html")
    found = extract(pages, drop=("html",))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
