"""Language identification with a linear-chain conditional random field over words.

Every word of a text gets a language, so texts that switch between languages are
handled. A word is scored by its prefixes, suffixes and character n-grams and, if
it is frequent, by itself; learned transitions say how likely a switch is from one
word to the next. Forward-backward gives each word's probabilities, and their
mean over the text is the text's score.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.common import forget

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
#: Rows of weights for hashed features, and words that pass through the chain together.
ROWS, CHAIN = 1 << 16, 64
BLOCK_CHARS = 1_000_000


@dataclass
class Model:
    """Learned weights: ``words`` gives frequent words a row of their own after the hashed ones; ``seen`` tells which rows had any."""

    languages: list[str]
    words: dict[str, int]
    weights: np.ndarray
    switches: np.ndarray
    seen: np.ndarray


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case; ``re`` also finds signs such as ½ and ②, which don't count without a letter."""
    return [w for w in WORD.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))]


def features(words: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of all words, and which word each belongs to."""
    marked = "".join(f"\x02{w}\x03" for w in words)
    c = np.frombuffer(marked.encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.flatnonzero(c == 3)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    owner = np.repeat(np.arange(len(words)), ends - starts + 1)
    rows, owners = [], []

    def add(values: np.ndarray, of: np.ndarray, kind: int) -> None:
        mixed = (values + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        rows.append((mixed >> np.uint64(48)).astype(np.int64))
        owners.append(of)

    add(c, owner, 1)
    for n in (2, 3, 4):  # with the word's ends marked, so that they are affixes too
        if len(c) >= n:
            gram = np.zeros(len(c) - n + 1, np.uint64)
            for i in range(n):
                gram = gram * np.uint64(1_000_003) + c[i : len(c) - n + 1 + i]
            inside = owner[: len(gram)] == owner[n - 1 :]
            add(gram[inside], owner[: len(gram)][inside], n)
    known = np.array([lexicon.get(w, -1) for w in words], np.int64)
    rows.append(ROWS + known[known >= 0])
    owners.append(np.flatnonzero(known >= 0))
    return np.concatenate(rows), np.concatenate(owners)


def _sums(rows: np.ndarray, owner: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(owner, weights[rows, k], n) for k in range(weights.shape[1])], axis=1)


def marginals(scores: np.ndarray, real: np.ndarray, switches: np.ndarray, pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Forward-backward over many chains at once.

    scores: chain x position x language. real: which positions hold a word; they
    come first in each chain. Returns the probabilities, and with ``pairs`` the
    expected number of each transition.
    """
    n, length, k = scores.shape
    emit = np.exp(scores - scores.max(2, keepdims=True))
    move = np.exp(switches - switches.max()).astype(scores.dtype)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    forward[:, 0] = emit[:, 0] / emit[:, 0].sum(1, keepdims=True)
    for t in range(1, length):
        step = (forward[:, t - 1] @ move) * emit[:, t]
        forward[:, t] = step / step.sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        step = (emit[:, t + 1] * backward[:, t + 1]) @ move.T
        backward[:, t] = np.where(real[:, t + 1, None], step / step.sum(1, keepdims=True), 1.0)
    found = forward * backward
    found /= found.sum(2, keepdims=True)
    if not pairs:
        return found, None
    expected = np.zeros((k, k))
    for t in range(1, length):
        both = forward[:, t - 1, :, None] * move * (emit[:, t] * backward[:, t])[:, None, :]
        expected += (both / both.sum((1, 2), keepdims=True))[real[:, t]].sum(0)
    return found, expected


def _chains(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Chain and position of every word; texts longer than a chain go on in the next."""
    place = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    number = -(-lengths // CHAIN)
    return np.repeat(np.cumsum(number) - number, lengths) + place // CHAIN, place % CHAIN, int(number.sum())


def train(texts: list[str], labels: list[str], steps: int = 30, seed: int = 5) -> Model:
    """Fit the field to labelled texts.

    Spans of different texts are strung together, so that the transitions learn
    from switches as well. Words found in three texts or more get a weight of their own.
    """
    languages = sorted(set(labels))
    words = [words_of(t) for t in texts]
    seen = Counter(chain.from_iterable(map(set, words)))
    lexicon = {w: i for i, w in enumerate(sorted(w for w, n in seen.items() if n >= 3))}
    rng = np.random.default_rng(seed)
    spans = []
    for ws, label in zip(words, labels, strict=True):
        at = 0
        while at < len(ws):
            size = int(rng.integers(4, 60))
            spans.append((ws[at : at + size], languages.index(label)))
            at += size
    rng.shuffle(spans)
    index = {w: i for i, w in enumerate(seen)}
    which = np.array([index[w] for ws, _ in spans for w in ws], np.int64)
    truth = np.repeat([k for _, k in spans], [len(ws) for ws, _ in spans]).astype(np.int64)
    k = len(languages)
    model = Model(languages, lexicon, np.zeros((ROWS + len(lexicon), k)), np.zeros((k, k)), np.zeros(ROWS + len(lexicon), bool))
    if k < 2 or not len(which):
        return model
    rows, owner = features(list(index), lexicon)
    model.seen[rows] = True
    row, column, n = _chains(np.array([len(which)]))
    real = np.zeros((n, CHAIN), bool)
    real[row, column] = True
    follows = column[1:] > 0
    observed = np.bincount(truth[:-1][follows] * k + truth[1:][follows], minlength=k * k).reshape(k, k)
    params, moments = [model.weights, model.switches], [[np.zeros_like(p), np.zeros_like(p)] for p in (model.weights, model.switches)]
    for step in range(1, steps + 1):
        scores = np.zeros((n, CHAIN, k))
        scores[row, column] = _sums(rows, owner, model.weights, len(index))[which]
        found, expected = marginals(scores, real, model.switches, pairs=True)
        wrong = found[row, column]
        wrong[np.arange(len(truth)), truth] -= 1
        by_word = np.stack([np.bincount(which, wrong[:, j], len(index)) for j in range(k)], axis=1)
        by_row = np.stack([np.bincount(rows, by_word[owner, j], len(model.weights)) for j in range(k)], axis=1)
        for p, (mean, square), slope in zip(params, moments, (by_row / len(which) + 1e-6 * model.weights, (expected - observed) / len(which)), strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            p -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model.weights = model.weights.astype(np.float32)
    return model


def identify(texts: list[str], model: Model) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The language with the highest mean probability over a text's words, that mean, and the share of familiar features."""
    words = [words_of(t) for t in texts]
    lengths = np.array([len(w) for w in words], np.int64)
    names, best, familiar = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
    if not lengths.sum() or not model.languages:
        return names, best, familiar
    distinct = list(set().union(*words))
    index = dict(zip(distinct, range(len(distinct)), strict=True))
    which = np.fromiter(map(index.__getitem__, chain.from_iterable(words)), np.int64, int(lengths.sum()))
    rows, owner = features(distinct, model.words)
    row, column, n = _chains(lengths)
    scores, real = np.zeros((n, CHAIN, len(model.languages)), np.float32), np.zeros((n, CHAIN), bool)
    scores[row, column], real[row, column] = _sums(rows, owner, model.weights, len(distinct))[which], True
    found = marginals(scores, real, model.switches)[0][row, column]
    text = np.repeat(np.arange(len(texts)), lengths)
    mean = np.stack([np.bincount(text, found[:, k], len(texts)) for k in range(found.shape[1])], axis=1) / np.maximum(1, lengths)[:, None]
    top = mean.argmax(1)
    known = np.bincount(owner, model.seen[rows], len(distinct)) / np.bincount(owner, minlength=len(distinct))
    familiar = np.bincount(text, known[which], len(texts)) / np.maximum(1, lengths)
    return [model.languages[k] if n else UNKNOWN for k, n in zip(top, lengths, strict=True)], np.clip(mean.max(1), 0, 1), familiar


def fit(labelled: DataFrame, rows_per_language: int = 120, words_per_row: int = 20_000, seed: int = 5) -> Model:
    """Train on a drawn sample of ``labelled`` (``doc_id``, ``text``, ``lang``): about ``rows_per_language`` texts of each.

    Of a longer text, ``words_per_row`` words from a drawn place are taken. So what reaches the driver
    is bounded; rows without text or language are left out.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return Model([], {}, np.zeros((ROWS, 0)), np.zeros((0, 0)), np.zeros(ROWS, bool))
    words = F.split("text", " ")
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.size(words) - words_per_row + 1)).cast("int") + 1
    part = F.when(F.size(words) > words_per_row, F.array_join(F.slice(words, start, words_per_row), " ")).otherwise(F.col("text"))
    shares = F.create_map(*(F.lit(x) for lang, n in sorted(counts.items()) for x in (lang, min(1.0, rows_per_language / n))))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20)
    sample = sorted((r["doc_id"], r["text"], r["lang"]) for r in usable.where(drawn).select("doc_id", part.alias("text"), "lang").collect())
    if len({r[2] for r in sample}) < len(counts):  # a rare language may miss the draw
        missing = [lang for lang in counts if lang not in {r[2] for r in sample}]
        sample += [(r["doc_id"], r["text"], r["lang"]) for lang in missing for r in usable.where(F.col("lang") == lang).orderBy("doc_id").select("doc_id", part.alias("text"), "lang").limit(1).collect()]
    return train([r[1] for r in sample], [r[2] for r in sample], seed=seed)


def language(text: Column, model: Model) -> Column:
    """``lang``, ``score`` and ``familiar`` (0 to 1) of a text; ``und`` and 0 if it is null or has no letter.

    ``score`` only compares the learned languages. ``familiar`` is the share of the words' features
    that were seen in training, which is low for texts in any other language.
    """

    @F.pandas_udf("lang string, score double, familiar double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        forget()
        names, scores, known, block, size = [], [], [], [], 0
        for i, text in enumerate(texts):
            block.append(text)
            size += len(text)
            if size >= BLOCK_CHARS or i == len(texts) - 1:
                found, sure, familiar = identify(block, model)
                names += found
                scores += sure.tolist()
                known += familiar.tolist()
                block, size = [], 0
        return pd.DataFrame({"lang": names, "score": scores, "familiar": known})

    return predict(F.coalesce(text, F.lit("")))


def with_language(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``familiar`` to every row; only the text is read. Existing columns of these names are replaced."""
    found = docs.withColumn("_found", language(F.col("text"), model))
    return found.withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score"), "familiar": F.col("_found.familiar")}).drop("_found")
