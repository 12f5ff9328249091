"""Counting, encoding and decoding SentencePiece tokens of a merge-based (BPE) model.

A text is cut into spaced words: runs of spaces with the word that follows. No
piece of the vocabulary continues over the start of such a word, so the words can
be encoded on their own; this is checked when the model is loaded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.common import kept, text_or_empty

SPACE = "▁"
SPACED_WORD = re.compile(" +[^ ]*")
#: Characters of text handled at once, and words remembered, by one Python worker.
BLOCK_CHARS, MEMORY_WORDS = 1_000_000, 600_000


def read_model(path: str) -> bytes:
    """The bytes of a ``.model`` file (under 1 MB for 32,000 pieces); they travel with the task."""
    with open(path, "rb") as f:
        return f.read()


def _load(model: bytes) -> sentencepiece.SentencePieceProcessor:
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    if any(SPACE in sp.id_to_piece(i).lstrip(SPACE) for i in range(len(sp))):
        raise ValueError("a piece continues over the start of a word; this model can't be encoded word by word")
    if sp.normalize("a  éﬁ ") != f"{SPACE}a{SPACE * 2}éﬁ{SPACE}":
        raise ValueError("the model changes characters or spaces before encoding; only plain models are supported")
    return sp


def spaced_words(text: str) -> list[str]:
    """The text's words, each without the one space before it; further spaces stay."""
    if SPACE in text:  # the model reads the mark as a space
        text = text.replace(SPACE, " ")
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return [w[1:] for w in SPACED_WORD.findall(" " + text)]
    return text.split(" ") if text else []


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, in lists of bounded size (one long text may be a list of its own)."""
    block, size = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


class _Counter:
    """Token counts of spaced words: strings proven to be one token at once, merged ones remembered."""

    def __init__(self, model: bytes):
        self.sp = _load(model)
        pieces = [p[1:] for i in range(len(self.sp)) if (p := self.sp.id_to_piece(i))[:1] == SPACE and not self.sp.is_control(i)]
        words = [p for p in pieces if p and SPACE not in p]
        self.whole = {w: 1 for w, ids in zip(words, self.sp.encode(words, num_threads=1), strict=True) if len(ids) == 1}
        self.whole[""] = 1  # a last single space
        self.known = dict(self.whole)

    def count(self, texts: list[str]) -> list[int]:
        if len(self.known) > MEMORY_WORDS:
            self.known = dict(self.whole)
        words = [spaced_words(t) for t in texts]
        rest = list(set().union(*words) - self.known.keys())
        self.known.update(zip(rest, map(len, self.sp.encode(rest, num_threads=1)), strict=True))
        return [sum(map(self.known.__getitem__, w)) for w in words]


def token_count(text: Column, model: bytes) -> Column:
    """Number of tokens of a text, as the SentencePiece library counts them; 0 for a null text."""

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        counter = kept(_Counter, model)
        return pa.array([n for block in _blocks(texts) for n in counter.count(block)], pa.int64())

    return tokens(text)


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    Counts equal those of the SentencePiece library for the whole text, without
    begin or end tokens. Vocabulary strings that encode alone as one token are
    found when the model is loaded and counted by lookup; only the other words
    are merged. A null text counts as empty: 0 bytes, 0 tokens. Existing columns
    of these names are replaced.
    """
    counted = docs.withColumns({"n_bytes": F.octet_length(text_or_empty()).cast("long"), "n_tokens": token_count(text_or_empty(), model)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


class _Encoder:
    """Vectorised Viterbi over many words at once.

    The best path to each position is the merge result of the word up to there.
    It ends in a piece that merges to itself and that holds beside the last piece
    of the path before it, which means that merging the two alone gives the two
    again. Other steps count as minus infinity, so one step per position is left.
    """

    BASE, MIX, CACHE_BITS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), 21
    SHIFT = np.uint64(64 - CACHE_BITS)

    def __init__(self, model: bytes):
        sp = _load(model)
        self.size = len(sp)
        usable = [i for i in range(self.size) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        self.text = {i: sp.id_to_piece(i) for i in usable}
        self.score = {sp.id_to_piece(i): sp.get_score(i) for i in usable}
        self.longest = max(map(len, self.score))
        self.bytes = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        self.power = self._powers(self.longest + 1)
        single = [i for i in usable if self.merge(self.text[i]) == [self.text[i]]]
        keys = np.array([self._hash(self.text[i]) for i in single], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(single, np.int64)[order]
        self.present = np.zeros(1 << self.CACHE_BITS, bool)
        self.present[(keys >> self.SHIFT).astype(np.int64)] = True
        joined = {(a, b) for p in self.score for a, b in zip(p, p[1:], strict=False)}
        self.inner = np.unique(np.array([ord(a) << 32 | ord(b) for a, b in joined], np.int64))
        self.pairs = np.full(1 << self.CACHE_BITS, -1, np.int64)
        self.holds = np.zeros(1 << self.CACHE_BITS, bool)
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.flat, self.counts = np.empty(0, np.int32), np.empty(0, np.int64)

    def _powers(self, n: int) -> np.ndarray:
        return np.array([pow(int(self.BASE), i, 1 << 64) for i in range(n)], np.uint64)

    def _hash(self, piece: str) -> np.uint64:
        h = 0
        for c in piece:
            h = (h * int(self.BASE) + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
        return np.uint64(h)

    def merge(self, text: str) -> list[str]:
        """Join the neighbours whose piece scores best, the leftmost first, until none is a piece."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(scores)
            if best == -np.inf:
                break
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _hold(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether two pieces stay as they are side by side; results are kept in a table of fixed size."""
        pair = left * self.size + right
        slot = ((pair.astype(np.uint64) * self.MIX) >> self.SHIFT).astype(np.int64)
        out, new = self.holds[slot], self.pairs[slot] != pair
        if new.any():
            fresh, at = np.unique(pair[new], return_inverse=True)
            texts = [(self.text[a], self.text[b]) for a, b in zip((fresh // self.size).tolist(), (fresh % self.size).tolist(), strict=True)]
            found = np.array([self.merge(a + b) == [a, b] for a, b in texts])
            out[new] = found[at]
            place = np.empty(len(fresh), np.int64)
            place[at] = slot[new]
            self.pairs[place], self.holds[place] = fresh, found
        return out

    def _viterbi(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of equally long words (rows of code points), flat in word order, and their number per word.

        A character outside the vocabulary is returned as the vocabulary's size plus its code point.
        """
        n, length = chars.shape
        prefix = np.zeros((length + 1, n), np.uint64)
        for i in range(length):
            prefix[i + 1] = prefix[i] * self.BASE + chars[:, i].astype(np.uint64) + np.uint64(1)
        last, back = np.full((length + 1, n), -1, np.int64), np.ones((length + 1, n), np.int64)
        for end in range(1, length + 1):
            starts = np.arange(end - 1, max(0, end - self.longest) - 1, -1)
            wanted = prefix[end] - prefix[starts] * self.power[end - starts][:, None]
            size, word = np.nonzero(self.present[(wanted >> self.SHIFT).view(np.int64)])
            wanted = wanted[size, word]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            hit = self.keys[at] == wanted
            size, word, piece = size[hit], word[hit], self.ids[at[hit]]
            before = last[starts[size], word]
            check = (before >= 0) & (before < self.size)
            holds = np.ones(len(piece), bool)
            holds[check] = self._hold(before[check], piece[check])
            # Of the steps to this position only one isn't minus infinity.
            last[end] = self.size + chars[:, end - 1].astype(np.int64)
            last[end, word[holds]], back[end, word[holds]] = piece[holds], size[holds] + 1
        tokens, used = np.full((n, length), -1, np.int64), np.zeros(n, np.int64)
        at, column = np.full(n, length), np.arange(n)
        for k in range(length - 1, -1, -1):
            live = at > 0
            if not live.any():
                break
            tokens[live, k] = last[at[live], column[live]]
            used += live
            at = np.where(live, at - back[at, column], 0)
        return tokens[tokens >= 0], used

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of distinct words, flat in the order given, and their number per word."""
        parts: list[str] = []
        owner: list[int] = []
        for i, word in enumerate(words):
            spaced = SPACE + word.replace(" ", SPACE)
            if len(spaced) <= 24:
                parts.append(spaced)
                owner.append(i)
                continue
            # A long word is cut where two neighbours stand together in no piece.
            c = np.frombuffer(spaced.encode("utf-32-le"), np.uint32).astype(np.int64)
            cuts = np.flatnonzero(~np.isin(c[:-1] << 32 | c[1:], self.inner)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(spaced)], strict=True):
                parts.append(spaced[a:b])
                owner.append(i)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        counts, found = np.zeros(len(parts), np.int64), []
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            step = max(1, 2_000_000 // (length * self.longest))
            for i in range(0, len(rows), step):
                some = rows[i : i + step]
                chars = np.frombuffer("".join(parts[j] for j in some).encode("utf-32-le"), np.uint32).reshape(len(some), length)
                tokens, used = self._viterbi(chars)
                counts[some] = used
                found.append((some, tokens))
        starts = np.cumsum(counts) - counts
        flat = np.empty(int(counts.sum()), np.int64)
        for some, tokens in found:
            flat[_spread(starts[some], counts[some])] = tokens
        owners = np.repeat(np.array(owner, np.int64), counts)
        unknown = flat >= self.size
        if unknown.any():  # a character outside the vocabulary becomes its UTF-8 bytes
            chars = flat[unknown] - self.size
            width = np.ones(len(flat), np.int64)
            width[unknown] = 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)
            raw = np.frombuffer(chars.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
            flat, unknown, owners = np.repeat(flat, width), np.repeat(unknown, width), np.repeat(owners, width)
            flat[unknown] = self.bytes[raw]
        return flat.astype(np.int32), np.bincount(owners, minlength=len(words))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the texts, flat, and their number per text."""
        if len(self.index) > MEMORY_WORDS:
            self.forget()
        words = [[] if t == "" else spaced_words(t) for t in texts]
        new = list(set().union(*words) - self.index.keys())
        if new:
            flat, counts = self._encode(new)
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new)), strict=True))
            self.flat, self.counts = np.concatenate([self.flat, flat]), np.concatenate([self.counts, counts])
        which = np.fromiter(map(self.index.__getitem__, chain.from_iterable(words)), np.int64)
        starts = np.cumsum(self.counts) - self.counts
        per_text = np.bincount(np.repeat(np.arange(len(texts)), [len(w) for w in words]), self.counts[which], len(texts))
        return self.flat[_spread(starts[which], self.counts[which])], per_text.astype(np.int64)


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each run, one run after the other."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))


@lru_cache(maxsize=2)
def _piece_bytes(model: bytes) -> list[bytes]:
    sp = _load(model)
    known = lambda i: "" if sp.is_control(i) else sp.id_to_piece(i)
    return [bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i) else known(i).replace(SPACE, " ").encode() for i in range(len(sp))]


def _lists(flat: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(flat, pa.int32()))


def _text_of(ids: np.ndarray, pieces: list[bytes]) -> str:
    text = b"".join(map(pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")
    return text[1:] if text[:1] == " " else text


def encode(text: Column, model: bytes) -> Column:
    """Token ids of a text, as the SentencePiece library gives them; a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = kept(_Encoder, model)
        for texts in batches:
            for block in _blocks(texts):
                yield _lists(*encoder.encode(block))

    return ids(F.coalesce(text, F.lit("")))


def decode(ids: Column, model: bytes) -> Column:
    """The text of token ids; null for null. Control tokens have no text, and ids outside the vocabulary fail."""

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        pieces = _piece_bytes(model)
        return pa.array([None if x is None else _text_of(x.values.to_numpy(zero_copy_only=False), pieces) for x in lists], pa.string())

    return text(ids)


def encode_and_decode(text: Column, model: bytes) -> Column:
    """``token_ids`` as ``encode`` gives them, and ``restored``: whether decoding them gives the text again.

    Each text is encoded once, and only a block of texts is held with its ids at a time.
    """

    @F.arrow_udf("struct<token_ids: array<int>, restored: boolean>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, pieces = kept(_Encoder, model), _piece_bytes(model)
        for texts in batches:
            for block in _blocks(texts):
                flat, counts = encoder.encode(block)
                ends = np.cumsum(counts)
                restored = [_text_of(flat[end - n : end], pieces) == t for t, n, end in zip(block, counts.tolist(), ends.tolist(), strict=True)]
                yield pa.StructArray.from_arrays([_lists(flat, counts), pa.array(restored, pa.bool_())], ["token_ids", "restored"])

    return coded(F.coalesce(text, F.lit("")))


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``restored`` to every row.

    ``restored`` says whether decoding the ids gives the text again. It is false
    only for texts that hold the mark U+2581, which the model reads as a space.
    A null text counts as empty and has no ids. Existing columns of these names
    are replaced; an empty table stays empty.
    """
    coded = docs.withColumn("_coded", encode_and_decode(F.col("text"), model))
    ids = F.col("_coded.token_ids")
    return coded.withColumns({"token_ids": ids, "n_tokens": F.size(ids).cast("long"), "restored": F.col("_coded.restored")}).drop("_coded")
