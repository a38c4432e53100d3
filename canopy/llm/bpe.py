"""Byte-pair encoding of whole texts with a public tokenizer file, and decoding back.

Tokenizers split a text into words before merging, so a text is encoded word by
word and each worker remembers the words it has met. What remains slow is long
text without a place to split. It is halved until the pieces are short, the
pieces are encoded together, and neighbours are concatenated up the tree: around
each join a window is encoded again and grown until it agrees with both sides,
so the result equals encoding the text in one go.

A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import base64
import hashlib
import re
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from canopy.llm.texts import column, slices

# Text longer than this without white space is encoded in pieces of at most this many characters.
PIECE_CHARS = 512
FIRST_WINDOW = 32
END_OF_TEXT = "<|endoftext|>"
# Words that a worker remembers; beyond it, it starts afresh.
MEMORY_WORDS = 300_000
_GAP = re.compile(r" (?=\S)")
_WIDE_GAP = re.compile(r" (?=\s|\Z)")

Tokens = list[tuple[int, int, int]]  # id, start and end in the text


def load(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_pieces(tokenizer: Tokenizer, text: str, spans: Sequence[tuple[int, int]]) -> list[Tokens]:
    found = tokenizer.encode_batch([text[a:b] for a, b in spans], add_special_tokens=False)
    return [[(i, a + s, a + e) for i, (s, e) in zip(x.ids, x.offsets, strict=True)] for x, (a, _) in zip(found, spans, strict=True)]


def _shared(one: Tokens, other: Tokens) -> tuple[int, int] | None:
    """First place where two consecutive tokens of ``one`` also stand side by side in ``other``, at the same characters."""
    at = {(a, b): k for k, (a, b) in enumerate(zip(other, other[1:], strict=False))}
    for k, pair in enumerate(zip(one, one[1:], strict=False)):
        (_, _, end), (_, start, _) = pair
        if pair in at and end <= start:  # not inside a character that is split into several tokens
            return k, at[pair]
    return None


def _join(tokenizer: Tokenizer, text: str, left: Tokens, right: Tokens, begin: int, cut: int, end: int) -> Tokens:
    """Tokens of text[begin:end] from those of its two parts, which meet at ``cut``."""
    size = FIRST_WINDOW
    while True:
        lo, hi = max(begin, cut - size), min(end, cut + size)
        (window,) = _encode_pieces(tokenizer, text, [(lo, hi)])
        near_left = [t for t in left[-4 * size :] if t[1] >= lo] if lo > begin else []
        near_right = [t for t in right[: 4 * size] if t[2] <= hi] if hi < end else []
        before = _shared(window, near_left) if lo > begin else (-1, -1)
        after = _shared([(i, -e, -s) for i, s, e in reversed(window)], [(i, -e, -s) for i, s, e in reversed(near_right)]) if hi < end else (-1, -1)
        if before and after:
            first, last = before[0] + 1, len(window) - 1 - after[0]
            if first <= last:
                head = left[: len(left) - len(near_left) + before[1] + 1] if lo > begin else []
                tail = right[len(near_right) - 1 - after[1] :] if hi < end else []
                return head + window[first:last] + tail
        size *= 2


def encode_unsplit(tokenizer: Tokenizer, text: str, piece_chars: int = PIECE_CHARS) -> list[int]:
    """Ids of a long text: pieces are encoded together and concatenated pairwise up a tree."""
    bounds = [*range(0, len(text), piece_chars), len(text)]
    spans = list(zip(bounds, bounds[1:], strict=False))
    parts = _encode_pieces(tokenizer, text, spans)
    while len(parts) > 1:
        merged, wider = [], []
        for k in range(0, len(parts) - 1, 2):
            (begin, cut), (_, end) = spans[k], spans[k + 1]
            merged.append(_join(tokenizer, text, parts[k], parts[k + 1], begin, cut, end))
            wider.append((begin, end))
        if len(parts) % 2:
            merged.append(parts[-1])
            wider.append(spans[-1])
        parts, spans = merged, wider
    return [i for i, _, _ in parts[0]] if parts else []


class Encoder:
    """Encodes texts word by word. A word and its ids are kept as little-endian 32-bit numbers.

    ``space_joins`` tells that the vocabulary attaches a space to the word after it;
    otherwise white space is dropped.
    """

    def __init__(self, path: str, space_joins: bool):
        self.tokenizer = load(path)
        self.space_joins = space_joins
        self.words: dict[str, bytes] = {}

    def _split(self, text: str) -> list[str]:
        """Pieces whose encodings, side by side, are that of the text."""
        if not self.space_joins:
            return text.replace("\n", " ").split(" ")
        if _WIDE_GAP.search(text):
            first, *rest = _GAP.split(text)
        else:
            first, *rest = text.split(" ")
        return [" " + first, *rest]  # marks the word that has no space before it; no other piece starts with one

    def _encode_words(self, words: list[str]) -> Iterator[list[int]]:
        found = iter(self.tokenizer.encode_batch_fast([w for w in words if len(w) <= PIECE_CHARS], add_special_tokens=False))
        for word in words:
            yield next(found).ids if len(word) <= PIECE_CHARS else encode_unsplit(self.tokenizer, word)

    def _learn(self, words: list[str]) -> None:
        texts = [w[1:] if w[:1] == " " else " " + w for w in words] if self.space_joins else words
        for word, ids in zip(words, self._encode_words(texts), strict=True):
            self.words[word] = array("I", ids).tobytes()

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Ids of each text."""
        split = [self._split(t or "") for t in texts]
        if len(self.words) > MEMORY_WORDS:
            self.words = {}
        new = set().union(*split) - self.words.keys()
        if new:
            self._learn(list(new))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


class RankEncoder(Encoder):
    """The same for a byte-level vocabulary given as a file of merge ranks, whose library is several times faster on new words."""

    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self.ranks = tiktoken.Encoding(path, pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self.space_joins = True
        self.words = {}

    def _encode_words(self, words: list[str]) -> Iterator[list[int]]:
        for word in words:
            yield self.ranks.encode(word, allowed_special="all") if END_OF_TEXT in word else self.ranks.encode_ordinary(word)


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file, kept between tasks: merge ranks (.tiktoken), or a tokenizer that drops white space."""
    if path not in _encoders:
        _encoders[path] = RankEncoder(path) if path.endswith(".tiktoken") else Encoder(path, space_joins=False)
    return _encoders[path]


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every document encoded and decoded again: doc_id, n_tokens, and digests of the ids and of the decoded text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_file)
        for batch in batches:
            texts = column(batch, "text")
            for lo, hi in slices(texts, 1_000_000):
                ids = [np.frombuffer(x, np.uint32).tolist() for x in own.encode(texts.slice(lo, hi - lo).to_pylist())]
                decoded = own.tokenizer.decode_batch(ids, skip_special_tokens=False)
                columns = [
                    column(batch, "doc_id").slice(lo, hi - lo),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(" ".join(map(str, x)).encode()).hexdigest() for x in ids]),
                    pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded]),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, schema)
