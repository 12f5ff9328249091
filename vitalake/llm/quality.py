"""Text quality, learned from labelled documents with supervised subword embeddings.

Every word, every pair of neighbouring words and every character n-gram of a word is
hashed to a learned vector. A document is the average of its vectors, and a softmax
over that average gives the probability of each label. A word that repeats the one
before is read as a mark of its own, so that stuttering texts look alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.common import kept, text_or_empty

#: Rows of the table of vectors, and their length.
ROWS, SIZE = 1 << 15, 12
REPEATED = "\x04"
#: Characters of text handled at once, and distinct words remembered, by one Python worker.
BLOCK_CHARS, MEMORY_WORDS = 2_000_000, 400_000


@dataclass
class Model:
    """Learned vectors, and the softmax weights and biases of both labels."""

    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def margins(self) -> np.ndarray:
        """What each vector adds to the second label's lead over the first."""
        return (self.vectors @ (self.weights[:, 1] - self.weights[:, 0])).astype(np.float64)


def _mixed(values: np.ndarray, kind: int) -> np.ndarray:
    """Rows of hashed values."""
    mixed = (values + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(49)).astype(np.int64)


def _word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of all words and their n-grams, which word each belongs to, and a hash of each word."""
    letters = np.frombuffer("".join(f"\x02{w}\x03" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(words)), lengths)
    power = np.cumprod(np.full(lengths.max(initial=0), 0x100000001B3, np.uint64))
    whole = np.add.reduceat(letters * power[np.arange(len(letters)) - starts[owner]], starts)
    rows, owners = [_mixed(whole, 1)], [np.arange(len(words))]
    for n in (2, 3, 4):  # with the word's ends marked
        gram = np.zeros(max(0, len(letters) - n + 1), np.uint64)
        for i in range(n):
            gram = gram * np.uint64(1_000_003) + letters[i : len(letters) - n + 1 + i]
        inside = owner[: len(gram)] == owner[n - 1 :] if len(gram) else np.zeros(0, bool)
        rows.append(_mixed(gram[inside], n))
        owners.append(owner[: len(gram)][inside])
    return np.concatenate(rows), np.concatenate(owners), whole


def split(text: str) -> list[str]:
    """Words between white space; one that repeats the word before becomes a mark."""
    words = text.split()
    return [REPEATED if i and w == words[i - 1] else w for i, w in enumerate(words)]


def _pairs(hashes: np.ndarray) -> np.ndarray:
    return _mixed(hashes[:-1] * np.uint64(31) + hashes[1:], 5)


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a text's vectors and their shares, which sum to 1."""
    words = split(text)
    if not words:
        return np.empty(0, np.int64), np.empty(0)
    distinct, which = np.unique(np.array(words, object), return_inverse=True)
    rows, owner, hashes = _word_features(distinct.tolist())
    times = np.bincount(rows, np.bincount(which)[owner], ROWS) + np.bincount(_pairs(hashes[which]), minlength=ROWS)
    used = np.flatnonzero(times)
    return used, times[used] / times.sum()


def train(found: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, seed: int = 3) -> Model:
    """Fit the vectors and the softmax by stochastic gradient descent, in batches of 32 documents, given as ``features``."""
    rng = np.random.default_rng(seed)
    model = Model(rng.uniform(-1 / SIZE, 1 / SIZE, (ROWS, SIZE)).astype(np.float32), np.zeros((SIZE, 2), np.float32), np.zeros(2, np.float32))
    steps, done = epochs * -(-len(labels) // 32), 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for i in range(0, len(order), 32):
            some = order[i : i + 32]
            shares = np.zeros((len(some), ROWS), np.float32)
            for row, document in zip(shares, some, strict=True):
                row[found[document][0]] = found[document][1]
            mean = shares @ model.vectors
            logits = mean @ model.weights + model.biases
            wrong = np.exp(logits - logits.max(1, keepdims=True))
            wrong /= wrong.sum(1, keepdims=True)
            wrong[np.arange(len(some)), labels[some]] -= 1
            rate = np.float32(0.5 * (1 - done / steps))
            slope = shares.T @ (wrong @ model.weights.T)
            model.weights -= rate * (mean.T @ wrong)
            model.biases -= rate * wrong.sum(0) / len(some)
            model.vectors -= rate * slope
            done += 1
    return model


def fit(docs: DataFrame, labels: DataFrame, rows_per_label: int = 1500, seed: int = 3) -> Model:
    """Train on about ``rows_per_label`` drawn documents of each label.

    ``docs`` holds ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``label`` (0 or 1); rows with a null
    label are left out, a null text counts as empty. The labels are drawn first, so only drawn texts leave
    the scan. Only hashed features reach the driver, at most one number for each vector and document,
    however long the texts are. Without labels every text scores 0.5.
    """
    usable = labels.where(F.col("label").isin(0, 1))
    counts = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    share = F.lit(0.0)
    for label, n in sorted(counts.items()):
        share = F.when(F.col("label") == label, F.lit(rows_per_label / n)).otherwise(share)
    drawn = usable.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("doc_id", "label")
    sample = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(drawn), "doc_id")

    @F.arrow_udf("struct<rows:array<int>,shares:array<float>>")
    def hashed(texts: pa.Array) -> pa.Array:
        found = [features(t.as_py()) for t in texts]
        columns = [pa.array([f[i] for f in found], pa.list_(t)) for i, t in ((0, pa.int32()), (1, pa.float32()))]
        return pa.StructArray.from_arrays(columns, ["rows", "shares"])

    table = sample.select("doc_id", "label", hashed("text").alias("f")).select("doc_id", "label", "f.*").toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    found = [(r.values.to_numpy(), s.values.to_numpy()) for r, s in zip(table["rows"], table["shares"], strict=True)]
    return train(found, table["label"].to_numpy().astype(np.int64), seed=seed)


class _Scorer:
    """Scores texts from sums that are remembered for each distinct word."""

    def __init__(self, margins: bytes, bias: float):
        self.margins, self.bias = np.frombuffer(margins, np.float64), bias
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.sums, self.sizes, self.hashes = np.empty(0), np.empty(0), np.empty(0, np.uint64)

    def score(self, texts: list[str]) -> np.ndarray:
        if len(self.index) > MEMORY_WORDS:
            self.forget()
        words = [split(t) for t in texts]
        new = list(set().union(*words) - self.index.keys())
        if new:
            rows, owner, hashes = _word_features(new)
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new)), strict=True))
            self.sums = np.concatenate([self.sums, np.bincount(owner, self.margins[rows], len(new))])
            self.sizes = np.concatenate([self.sizes, np.bincount(owner, minlength=len(new))])
            self.hashes = np.concatenate([self.hashes, hashes])
        lead = np.zeros(len(texts))
        for i, ws in enumerate(words):
            if ws:
                which = np.fromiter(map(self.index.__getitem__, ws), np.int64, len(ws))
                total = self.sums[which].sum() + self.margins[_pairs(self.hashes[which])].sum()
                lead[i] = total / (self.sizes[which].sum() + len(ws) - 1)
        return 1 / (1 + np.exp(-np.clip(lead + self.bias, -700, 700)))


def quality(text: Column, model: Model) -> Column:
    """The probability of label 1, from 0 to 1; a null text scores like an empty one."""
    margins, bias = model.margins().tobytes(), float(model.biases[1] - model.biases[0])

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        scorer, found, block, size = kept(_Scorer, margins, bias), [np.empty(0)], [], 0
        for text in texts:
            block.append(text.as_py())
            size += len(block[-1])
            if size >= BLOCK_CHARS:
                found.append(scorer.score(block))
                block, size = [], 0
        return pa.array(np.concatenate([*found, scorer.score(block)]), pa.float64())

    return scores(text_or_empty(text))
