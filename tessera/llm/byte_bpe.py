"""Byte-level BPE encoding and decoding from a file of token ranks, in linear time.

Merging pairs by rank takes quadratic time on a long match.  The same tokens follow from a search
from left to right: a sequence of tokens is the encoding exactly when each two neighbours stay
apart if merged on their own.  An Aho-Corasick automaton over the vocabulary proposes the longest
token at a position; where it cannot stand beside the token before it, the next shorter one is
tried, and where none fits, the last token is taken back.  A position that failed once is never
entered again, which bounds the work.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.llm.tokens import SPLIT_PATTERN, TextEncoder


class ByteBpe:
    """Encoder of single matches of the split pattern.  Bytes are handled as the Latin-1
    characters of the same numbers, since the automaton takes strings."""

    def __init__(self, ranks: dict[str, int]):
        self.ranks = ranks
        self.automaton = ahocorasick.Automaton()
        for token in ranks:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.compatible = lru_cache(maxsize=1 << 17)(self._compatible)
        self.shorter = lru_cache(maxsize=1 << 16)(self._shorter)

    def merged(self, text: str) -> list[str]:
        """The tokens of ``text`` by merging the pair of lowest rank again and again."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [self.ranks.get(a + b) for a, b in zip(parts, parts[1:])]
            rank = min((r for r in pairs if r is not None), default=None)
            if rank is None:
                break
            at = pairs.index(rank)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _compatible(self, left: str, right: str) -> bool:
        return self.merged(left + right) == [left, right]

    def _shorter(self, token: str) -> str | None:
        """The longest token that ``token`` starts with, itself left out."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks),
                    None)

    def longest(self, text: str, start: int) -> str:
        return next(self.automaton.iter_long(text, start))[1]

    def encode(self, match: str) -> list[int]:
        text = match.encode().decode("latin-1")
        if text in self.ranks:
            return [self.ranks[text]]
        tokens: list[str] = []
        failed: set[int] = set()
        at, token = 0, self.longest(text, 0)
        while at < len(text):
            while token is not None and (at + len(token) in failed
                                         or tokens and not self.compatible(tokens[-1], token)):
                token = self.shorter(token)
            if token is not None:
                tokens.append(token)
                at += len(token)
                token = self.longest(text, at) if at < len(text) else None
            else:
                failed.add(at)
                last = tokens.pop()
                at -= len(last)
                token = self.shorter(last)
        return [self.ranks[token] for token in tokens]


def read_ranks(model: bytes) -> dict[str, int]:
    """Ranks by token from lines of a base64 token and its rank.  Every single byte must be a
    token, so that any text can be encoded."""
    ranks = {base64.b64decode(token).decode("latin-1"): int(rank)
             for token, rank in map(bytes.split, model.splitlines()) if token}
    if missing := sum(chr(byte) not in ranks for byte in range(256)):
        raise ValueError(f"{missing} single bytes are not in the vocabulary")
    return ranks


def _texts(packed: pa.Array, model: bytes) -> pa.Array:
    decoder = _decoder(model)
    return pa.array((decoder(value.as_py() or b"") for value in packed), pa.binary())


@lru_cache(maxsize=2)
def _encoder(model: bytes, pattern: str) -> TextEncoder:
    return TextEncoder(ByteBpe(read_ranks(model)).encode, pattern)


@lru_cache(maxsize=2)
def _decoder(model: bytes) -> Callable[[bytes], bytes]:
    tokens = {rank: token.encode("latin-1") for token, rank in read_ranks(model).items()}
    return lambda ids: b"".join(map(tokens.__getitem__, memoryview(ids).cast("I")))


def encode(text: Column, model: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """The token ids of a text column as one binary value per row: little-endian unsigned 32-bit
    integers.  Strings of special tokens are ordinary text; NULL is encoded as the empty text.

    ``model`` is the content of the rank file, ``pattern`` cuts a text into the matches that are
    encoded by themselves.
    """
    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        return pa.array(_encoder(model, pattern).texts(texts), pa.binary())

    # Else Spark would run it again for each use of the ids.
    return ids.asNondeterministic()(text.cast("string"))


def decode(ids: Column, model: bytes) -> Column:
    """The bytes that packed token ids stand for; NULL gives no bytes.  An id outside the
    vocabulary is an error."""
    @F.arrow_udf("binary")
    def texts(packed: pa.Array) -> pa.Array:
        return _texts(packed, model)

    return texts(ids)


def round_trip(text: Column, model: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """``ids`` and ``decoded``, a struct: what :func:`encode` gives for a text, and what
    :func:`decode` makes of it.  Both run in the same Python worker, so a task needs only one."""
    @F.arrow_udf("struct<ids: binary, decoded: binary>")
    def both(texts: pa.Array) -> pa.Array:
        ids = pa.array(_encoder(model, pattern).texts(texts), pa.binary())
        return pa.StructArray.from_arrays([ids, _texts(ids, model)], ["ids", "decoded"])

    return both.asNondeterministic()(text.cast("string"))
