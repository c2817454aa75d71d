"""Token ids of whole texts, packed as little-endian unsigned 32-bit integers.

Byte-level BPE encodes each match of a split pattern by itself, so the ids of a word never depend
on its neighbours.  Texts repeat most of their words: each batch is cut into words, distinct words
are encoded once, and each Python worker remembers their ids in tables of bounded size.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from tessera.llm.batches import parts

#: The standard split pattern of byte-level BPE vocabularies.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

# Unicode white space.  A run of other characters, with one space before it, is a word: no match
# of the split pattern crosses its ends.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_words_of = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+").findall
# Elsewhere than in longer runs of white space, each space begins a word.
_RUN_OF_SPACE = f"[{_SPACE}][{_SPACE}]"

PART_BYTES = 8 << 20
REMEMBERED = 600_000
LONGEST_REMEMBERED = 64


class Remembered(dict):
    """Results of ``make`` by key, without very long keys.  When full it forgets the newer half: common
    keys come early."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> bytes:
        value = self.make(key)
        if len(key) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                while len(self) > REMEMBERED // 2:
                    self.popitem()
            self[key] = value
        return value


class TextEncoder:
    """Packed ids of texts, from a function that encodes one match of the split pattern."""

    def __init__(self, encode_match: Callable[[str], list[int]], pattern: str = SPLIT_PATTERN):
        self.matches_of = regex.compile(pattern).findall
        self.by_match = Remembered(lambda match: array("I", encode_match(match)).tobytes())
        self.plain = pattern == SPLIT_PATTERN

    def word(self, word: str) -> bytes:
        """Ids of a word with the space before it.  By the standard pattern, letters are one match,
        and so is a mark after them."""
        if self.plain:
            letters = word[1:] if word[:1] == " " else word
            if letters.isalpha():
                return self.by_match[word]
            if letters[-1:] in (",", ".") and letters[:-1].isalpha():
                return self.by_match[word[:-1]] + self.by_match[letters[-1]]
        return b"".join(map(self.by_match.__getitem__, self.matches_of(word)))

    def text(self, text: str) -> bytes:
        return b"".join(map(self.word, _words_of(text)))

    def texts(self, texts: pa.StringArray) -> list[bytes]:
        """Packed ids of each text; NULL has none."""
        found: list[bytes] = []
        for start, length in parts(texts, PART_BYTES):
            found += self._part(texts.slice(start, length).fill_null(""))
        return found

    def _part(self, texts: pa.StringArray) -> list[bytes]:
        # A line break begins a word too: it is never encoded with what stands before it, unless
        # that is white space.
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")
        starts = split.offsets.to_numpy() - split.offsets[0].as_py()
        words = split.flatten().dictionary_encode()
        index = words.indices.to_numpy().astype(np.int64)
        # The first word of a text has no space before it.
        firsts = words.take(pa.array(starts[:-1])).to_pylist()
        index[starts[:-1]] = len(words.dictionary) + np.arange(len(texts))
        packed = [self.word(word if word[:1] == "\n" else " " + word)
                  for word in words.dictionary.to_numpy(zero_copy_only=False)]
        packed += map(self.word, firsts)

        table = np.frombuffer(b"".join(packed), "<u4")
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        counts = sizes[index]
        ends = np.cumsum(counts)
        source = np.repeat((np.cumsum(sizes) - sizes)[index] - ends + counts, counts)
        ids = memoryview(table[source + np.arange(len(source))]).cast("B")
        edges = np.r_[0, 4 * ends][starts].tolist()
        found = [bytes(ids[a:b]) for a, b in zip(edges, edges[1:])]

        runs = pc.match_substring_regex(texts, _RUN_OF_SPACE)
        for at in np.flatnonzero(runs.to_numpy(zero_copy_only=False)).tolist():
            found[at] = self.text(texts[at].as_py())
        return found


def load_tokenizer(model: bytes) -> Tokenizer:
    """A tokenizer that takes the strings of its special tokens as ordinary text."""
    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.encode_special_tokens = True
    return tokenizer


def byte_characters() -> dict[int, str]:
    """The characters that stand for bytes in the vocabulary of a byte-level tokenizer: printable
    Latin-1 characters for themselves, characters from number 256 on for the other bytes."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {
        byte: chr(256 + place) for place, byte in enumerate(others)}


@lru_cache(maxsize=2)
def tokenizer_encoder(model: bytes) -> TextEncoder:
    """Encoder by a byte-level ``tokenizers`` model (the content of its JSON file)."""
    tokenize, characters = load_tokenizer(model).model.tokenize, byte_characters()

    def encode_match(match: str) -> list[int]:
        if match.isascii() and match.isprintable():  # only the space has another character
            spelled = match.replace(" ", characters[0x20])
        else:
            spelled = match.encode().decode("latin-1").translate(characters)
        return [token.id for token in tokenize(spelled)]

    return TextEncoder(encode_match)


def read_model(path: str) -> bytes:
    """The content of a vocabulary file; it travels to the workers inside the functions that use
    it, so only the driver needs the file."""
    with open(path, "rb") as file:
        return file.read()
