"""Spelling variants: words that differ by one letter, each tied to its most frequent form.

Two words of six letters or more that differ by one inserted, deleted or replaced
letter share at least the first or the last half of the shorter one. So words are
dealt to tasks by either half, and every task scans its own sorted list.

The scan keeps edit-distance rows for the prefixes of the list. Neighbours in the
list share their rows up to their longest common prefix (LCP); of each row only the
three cells beside the diagonal matter. A stretch of the list whose shared prefix is
already more than one edit away from a word is skipped for that word.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.common import saved

#: A word is a run of these letters; only A-Z are lower-cased.
LETTERS = r"[A-Za-zÀ-ÿ]"
#: Fewest letters of a word; halves of shorter ones would not tell words apart.
LEAST_LETTERS = 6
#: Words listed in one task, and pairs of a word and a stretch that are looked at together.
LISTED, TOGETHER = 40_000, 2_000_000


def _lower_ascii(word: Column) -> Column:
    """The word with A-Z in lower case; translating letter by letter is slow, so only other alphabets pay for it."""
    plain = F.octet_length(word) == F.char_length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


def runs(docs: DataFrame, text: str = "text", least: int = LEAST_LETTERS) -> DataFrame:
    """All rows' words of ``least`` letters or more as ``word``, one row for each occurrence, with the other columns."""
    others = [c for c in docs.columns if c not in (text, "word")]
    found = docs.select(*others, F.explode(F.regexp_extract_all(F.col(text), F.lit(f"{LETTERS}++"), F.lit(0))).alias("word"))
    return found.where(F.char_length("word") >= least).withColumn("word", _lower_ascii(F.col("word")))


def vocabulary(words: DataFrame, least_count: int = 5) -> DataFrame:
    """``word`` and its number ``n`` of rows, for words with at least ``least_count`` rows and six letters."""
    long_enough = words.where(F.char_length("word") >= LEAST_LETTERS)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _letters(words: list[str], width: int) -> np.ndarray:
    """Code points, a row for each word, filled up with zeros."""
    return np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le"), np.uint32).reshape(len(words), width)


def _stretches(letters: np.ndarray) -> list[np.ndarray]:
    """For each depth d, where stretches of the sorted list that share their first d letters begin, and the list's end."""
    same = np.cumprod(letters[1:] == letters[:-1], axis=1, dtype=np.uint8).sum(1)  # LCP of each word with the one before
    return [np.concatenate([[0], 1 + np.flatnonzero(same < d), [len(letters)]]) for d in range(letters.shape[1] + 1)]


def near_words(words: list[str], half: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions in a sorted list of distinct words, one edit apart and equal in the first ``half`` letters.

    Each pair is given both ways. ``half`` must be at least 1 and no more than the shortest word's length.
    """
    size = np.fromiter(map(len, words), np.int64, len(words))
    width = int(size.max(initial=0)) + 1  # every word ends in a zero, which tells it from longer ones
    letters = _letters(words, width + 2)
    begins = _stretches(letters[:, :width])
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    # Every word starts at the stretch that shares its first letters, zero edits away.
    own = np.searchsorted(begins[half], np.arange(len(words)), "right") - 1
    work = [(half, np.arange(len(words)), own, np.tile(np.array([1, 0, 1], np.int8)[:, None], len(words)))]
    while work:
        depth, word, stretch, (left, middle, right) = work.pop()
        if depth >= width:
            continue
        low, high = begins[depth][stretch], begins[depth][stretch + 1]
        first = np.searchsorted(begins[depth + 1], low)
        inner = np.searchsorted(begins[depth + 1], high) - first
        at = np.repeat(np.arange(len(word)), inner)
        deeper = np.arange(len(at)) - np.repeat(np.cumsum(inner) - inner, inner) + first[at]
        later = begins[depth + 1][deeper + 1] > word[at] + 1  # a pair is found from its first word
        at, deeper = at[later], deeper[later]
        word, left, middle, right = word[at], left[at], middle[at], right[at]
        letter = letters[begins[depth + 1][deeper], depth]
        # Stretches of one word that ends here: the cell at the other word's end is the distance.
        ends = letter == 0
        cell = size[word[ends]] - depth + 1
        row = np.stack([left[ends], middle[ends], right[ends]])
        near = (cell >= 0) & (cell <= 2)
        near[near] = row[cell[near], np.flatnonzero(near)] == 1
        found.append((word[ends][near], begins[depth + 1][deeper[ends][near]]))
        # The next row: cells for one letter less, as many and one more of the word than of the prefix.
        left = np.minimum(left + (letters[word, depth - 1] != letter), middle + 1)
        middle = np.minimum(np.minimum(middle + (letters[word, depth] != letter), right + 1), left + 1)
        right = np.minimum(right + (letters[word, depth + 1] != letter), middle + 1)
        go = ~ends & (np.minimum(np.minimum(left, middle), right) <= 1)
        word, deeper, row = word[go], deeper[go], np.stack([left[go], middle[go], right[go]]).astype(np.int8)
        parts = max(1, -(-len(word) // TOGETHER))
        work += [(depth + 1, *part) for part in zip(np.array_split(word, parts), np.array_split(deeper, parts), np.array_split(row, parts, axis=1), strict=True)]
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    return np.concatenate([a, b]), np.concatenate([b, a])


def _best_near(listed: pa.Table) -> pa.Table:
    """Near words of one task's lists: for every word with any their number, and the most frequent one."""
    names = ["word", "n_near", "form_n", "form"]
    out: list[tuple] = []
    keys = [listed[c].to_numpy(zero_copy_only=False) for c in ("backward", "half")]
    for backward, half in np.unique(np.stack(keys), axis=1).T.tolist():
        rows = listed.filter(pa.array((keys[0] == backward) & (keys[1] == half)))
        words, n = rows["word"].to_pylist(), rows["n"].to_numpy()
        order = sorted(range(len(words)), key=lambda i: words[i][::-1]) if backward else sorted(range(len(words)), key=words.__getitem__)
        words, n = [words[i] for i in order], n[order]
        a, b = near_words([w[::-1] for w in words] if backward else words, half)
        size = np.fromiter(map(len, words), np.int64, len(words))
        keep = np.minimum(size[a], size[b]) // 2 == half  # other pairs belong to another list
        if backward:  # pairs that are equal in the first half too are found by it
            start = _letters([w[:half] for w in words], half)
            keep &= (start[a] != start[b]).any(1)
        a, b = a[keep], b[keep]
        place = np.empty(len(words), np.int64)
        place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
        best = np.lexsort((place[b], -n[b], a))
        a, b = a[best], b[best]
        one, first, count = np.unique(a, return_index=True, return_counts=True)
        out.append(([words[i] for i in one], count, n[b[first]], [words[i] for i in b[first]]))
    return pa.table({
        name: pa.array([x for part in out for x in part[i]], pa.string() if name in ("word", "form") else pa.int64()) for i, name in enumerate(names)
    })


def with_forms(words: DataFrame, times: int = 5) -> DataFrame:
    """Tie every word to the near word that it is probably a variant of.

    ``words`` holds distinct, non-null ``word`` of six letters or more and their frequency ``n``.
    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. Near words differ by one
    inserted, deleted or replaced letter; ``n_near`` is their number. ``form`` is the most
    frequent of them (ties: the first in code-point order) if it is at least ``times`` as
    frequent as the word, which must be 2 or more; else it and ``form_n`` are null. ``root`` is reached from the word by
    following forms to the last, and is the word itself if it has none. An empty table gives no rows.
    """
    words = saved(words.select("word", "n"), "vocabulary")
    total, most = words.agg(F.count("*"), F.max("n")).first()
    size = F.char_length("word")
    half = F.floor(size / 2).cast("int")
    # A word meets those of its own length or longer by its own half, and shorter ones by theirs.
    halves = F.array_distinct(F.array(half, F.floor((size - 1) / 2).cast("int")))
    ends = F.array(F.struct(F.lit(False).alias("backward"), F.col("word").alias("w")), F.struct(F.lit(True).alias("backward"), F.reverse("word").alias("w")))
    listed = words.select("word", "n", F.explode(halves).alias("half"), ends.alias("ends")).withColumn("end", F.explode("ends"))
    bucket = F.pmod(F.xxhash64("half", "end.backward", F.substring("end.w", F.lit(1), F.col("half"))), F.lit(1 + 4 * total // LISTED))
    listed = listed.select("word", "n", "half", "end.backward", bucket.alias("bucket"))
    near = listed.groupBy("bucket").applyInArrow(_best_near, "word string, n_near long, form_n long, form string")
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best"))
    joined = words.join(best, "word", "left")
    strong = -F.col("best.col1") >= times * F.col("n")
    found = saved(
        joined.select(
            "word",
            F.when(strong, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(strong, -F.col("best.col1")).alias("form_n"),
        ),
        "forms",
    )
    # Each step multiplies the frequency, so a chain is short; the reach of the roots doubles with every round.
    chain = int(math.log(max(1, most or 1), times)) + 1
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(chain.bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
