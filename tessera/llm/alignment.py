"""Alignment of two tokenizers over the same texts, and how well their tokens belong together.

Both cut a text into tokens of their own.  Places where both have a cut divide it into groups, the
shortest runs of tokens that cover the same bytes on both sides.  Inside a group, tokens whose bytes
overlap are linked, and the number of documents that link two tokens tells usual matches from chance
ones.

No token of either side reaches across the space before a word, so each distinct word of some
megabytes of text is aligned once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from tessera.llm.batches import packed_rows, parts, ranges
from tessera.llm.stored import stored
from tessera.llm.tokens import byte_characters, load_tokenizer, tokenizer_encoder

SHARD_BYTES = 4 << 20

# A word begins after each space that follows other characters than white space.
_words_of = re.compile(r"(?<=\S) (?!$)").split
# In other texts than these, that is every space.
_ODD_SPACE = r"^ | \z|[\t-\r\x1c-\x1f\x{85}\p{Z}] "

COUNTS = ("n_left", "n_right", "n_groups")
ALIGNED = (f"{', '.join(f'{name} long' for name in COUNTS)}, groups string, shard long, links binary, "
           "pairs struct<left: binary, right: binary, documents: binary>")


class Vocabulary:
    """The bytes that each token id stands for."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array(list(map(len, tokens)))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.names = pa.array(map(str, range(len(tokens))), pa.binary())

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self.bytes[ranges(self.starts[ids], self.sizes[ids])]


class Aligner:
    """Both tokenizers: a byte-level ``tokenizers`` model on the left, a ``sentencepiece`` model on
    the right."""

    def __init__(self, byte_model: bytes, piece_model: bytes):
        self.encoder = tokenizer_encoder(byte_model)
        tokenizer = load_tokenizer(byte_model)
        bytes_of = {ord(character): byte for byte, character in byte_characters().items()}
        self.left = Vocabulary([
            (tokenizer.id_to_token(n) or "").translate(bytes_of).encode("latin-1", "ignore")
            for n in range(tokenizer.get_vocab_size())])
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        names = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))
        self.right = Vocabulary([
            bytes([int(name[3:5], 16)]) if self.pieces.is_byte(n) else name.replace("▁", " ").encode()
            for n, name in enumerate(names)])

    def tokens(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words with a space before them, and how many each has, on the left and on the
        right."""
        packed = [self.encoder.word(" " + word) for word in words]
        pieces = self.pieces.encode(words, num_threads=1)
        return (np.frombuffer(b"".join(packed), "<u4"),
                np.fromiter(map(len, packed), np.int64, len(words)) // 4,
                np.fromiter(chain.from_iterable(pieces), np.int64),
                np.fromiter(map(len, pieces), np.int64, len(words)))


def shared_cuts(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens lie before each end that both sides have, from the ends of their tokens."""
    left_at = dict(zip(left.tolist(), range(1, len(left) + 1)))
    right_at = dict(zip(right.tolist(), range(1, len(right) + 1)))
    shared = sorted(left_at.keys() & right_at.keys())
    return tuple(np.fromiter(map(at.__getitem__, shared), np.int64, len(shared))
                 for at in (left_at, right_at))


def _joined(values: pa.Array, ends: np.ndarray, separator: bytes) -> pa.Array:
    lists = pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), values)
    return pc.binary_join(lists, pa.scalar(separator, pa.binary()))


def _spelled(ids: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary,
             words: list[bytes]) -> np.ndarray:
    """Whether the tokens of each word spell it."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    of_word = np.repeat(np.arange(len(words)), counts)
    good = np.bincount(of_word, vocabulary.sizes[ids], len(words)) == sizes
    same = vocabulary.spell(ids[good[of_word]]) == np.frombuffer(
        b"".join(word for word, fits in zip(words, good.tolist()) if fits), np.uint8)
    wrong = np.repeat(np.flatnonzero(good), sizes[good])[~same]
    good[wrong] = False
    return good


def align_part(texts: pa.Array, aligner: Aligner) -> dict[str, object]:
    """Columns for some texts, none of them NULL or empty: numbers of tokens and groups, groups and
    links, and the pairs that links are numbers of.  A text whose tokens don't spell it has none."""
    if not len(texts):
        nothing = np.zeros(0, np.int64)
        return dict.fromkeys(COUNTS, nothing) | dict.fromkeys(
            ("groups", "links"), pa.array([], pa.binary())) | {"pairs": None}
    lists = pc.split_pattern(texts, " ")
    odd = np.flatnonzero(pc.match_substring_regex(texts, _ODD_SPACE).to_numpy(zero_copy_only=False))
    if len(odd):
        order = np.arange(len(texts))
        order[odd] = len(texts) + np.arange(len(odd))
        own = pa.array([_words_of(text) for text in texts.take(odd).to_pylist()], lists.type)
        lists = pa.concat_arrays([lists, own]).take(order)
    ends = (lists.offsets.to_numpy() - lists.offsets[0].as_py())[1:].astype(np.int64)
    encoded = lists.flatten().dictionary_encode()
    index, words = encoded.indices.to_numpy(), encoded.dictionary.to_pylist()

    left, n_left, right, n_right = aligner.tokens(words)
    spelled = [b" " + word.encode() for word in words]
    good = (_spelled(left, n_left, aligner.left, spelled)
            & _spelled(right, n_right, aligner.right, spelled))
    if not good.all():
        wrong = np.unique(np.searchsorted(ends, np.flatnonzero(~good[index]), side="right"))
        rest = np.delete(np.arange(len(texts)), wrong)
        return spread(align_part(texts.take(rest), aligner), rest, len(texts))

    left_ends, right_ends = aligner.left.sizes[left].cumsum(), aligner.right.sizes[right].cumsum()
    left_cuts, right_cuts = shared_cuts(left_ends, right_ends)
    groups = pc.binary_join_element_wise(
        _joined(aligner.left.names.take(left), left_cuts, b","),
        _joined(aligner.right.names.take(right), right_cuts, b","), pa.scalar(b"|", pa.binary()))
    word_groups = np.searchsorted(left_cuts, n_left.cumsum()) + 1
    word_texts = _joined(groups, word_groups, b";")

    # Between two neighbouring cuts of either side lies one token of each: a link.
    cut = np.zeros(left_ends[-1] + 1, bool)
    cut[left_ends] = cut[right_ends] = True
    cuts = np.flatnonzero(cut)
    pairs, links = np.unique(left[np.searchsorted(left_ends, cuts)].astype(np.int64) << 32
                             | right[np.searchsorted(right_ends, cuts)], return_inverse=True)
    word_links = np.searchsorted(cuts, left_ends[n_left.cumsum() - 1]) + 1
    n_links = np.diff(word_links, prepend=0)
    kind = np.uint16 if len(pairs) <= 1 << 16 else np.uint32
    links = links.astype(kind)[ranges((word_links - n_links)[index], n_links[index])]
    link_ends = n_links[index].cumsum()[ends - 1]
    documents, seen = np.zeros(len(pairs), np.uint32), np.zeros(len(pairs), bool)
    for own in np.split(links, link_ends[:-1]):
        seen[own] = True
        documents += seen
        seen[own] = False
    starts = np.r_[0, ends[:-1]]
    sizes = dict(zip(COUNTS, (n_left, n_right, np.diff(word_groups, prepend=0))))
    return {name: np.add.reduceat(size[index], starts) for name, size in sizes.items()} | {
        "groups": _joined(word_texts.take(encoded.indices), ends, b";"),
        "links": packed_rows(links, link_ends),
        "pairs": {"left": (pairs >> 32).astype("<u4").tobytes(),
                  "right": (pairs & 0xFFFFFFFF).astype("<u4").tobytes(),
                  "documents": documents.tobytes()}}


def spread(found: dict[str, object], rows: np.ndarray, size: int) -> dict[str, object]:
    """Columns of some rows as columns of all ``size`` rows; the others have zeros and nothing."""
    at = np.full(size, -1)
    at[rows] = np.arange(len(rows))
    places = pa.array(at, mask=at < 0)
    return {name: value if name == "pairs" else
            pc.fill_null(pa.array(value).take(places), 0 if name in COUNTS else b"")
            for name, value in found.items()}


@lru_cache(maxsize=1)
def _aligner(byte_model: bytes, piece_model: bytes) -> Aligner:
    return Aligner(byte_model, piece_model)


def align_texts(docs: DataFrame, byte_model: bytes, piece_model: bytes, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Each text cut by both tokenizers, given as the contents of their files: ``key``, ``n_left``,
    ``n_right`` and ``n_groups`` (tokens on both sides, and groups) and ``groups``, such as
    ``5,17|9;8|3,4``: the ids of a group on the left and on the right.

    A space is put before each text, and strings of special tokens are ordinary text.  A text that is
    NULL or empty, or that the tokens of a side don't spell, has no tokens.  The columns ``shard``,
    ``links`` and ``pairs`` are for :func:`weigh_links`: links are numbers of pairs, which the first row
    of each shard lists with the number of documents that have them.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = f"key {source.schema['key'].dataType.simpleString()}, {ALIGNED}"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_model, piece_model)
        shard = TaskContext.get().partitionId() << 40
        for batch in batches:
            for start, length in parts(batch.column("text"), SHARD_BYTES):
                part = batch.slice(start, length)
                texts = part.column("text")
                full = np.flatnonzero(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
                found = spread(align_part(texts.take(full), aligner), full, length)
                found["groups"] = found["groups"].cast(pa.string())
                found["pairs"] = pa.array([found["pairs"], *[None] * (length - 1)], pa.struct(
                    [(name, pa.binary()) for name in ("left", "right", "documents")]))
                yield pa.RecordBatch.from_pydict({
                    "key": part.column("key"), **{name: found[name] for name in (*COUNTS, "groups")},
                    "shard": np.full(length, shard), "links": found["links"], "pairs": found["pairs"]})
                shard += 1

    return source.mapInArrow(align, schema).withColumnRenamed("key", key)


def weigh_links(aligned: DataFrame) -> DataFrame:
    """What :func:`align_texts` returns, with the counts of all documents: ``n_links``, ``n_best`` (the
    links whose pair is in the most documents of all pairs with the same left token, ties included)
    and ``count_sum`` (the numbers of documents that have each link's pair, summed over the links).

    Columns may have been added to ``aligned`` or dropped, but for ``shard``, ``links`` and ``pairs``.
    """
    table = stored(aligned, "alignment")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, pairs in zip(batch.column("shard").to_pylist(), batch.column("pairs").to_pylist()):
                columns = {name: np.frombuffer(value, "<u4").astype(np.int64)
                           for name, value in pairs.items()}
                size = len(columns["left"])
                yield pa.RecordBatch.from_pydict(
                    {"shard": np.full(size, shard), "number": np.arange(size), **columns})

    pairs = table.where("pairs IS NOT NULL").select("shard", "pairs").mapInArrow(
        unpack, "shard long, number long, left long, right long, documents long")
    counts = pairs.groupBy("left", "right").agg(F.sum("documents").alias("count"))
    most = counts.groupBy("left").agg(F.max("count").alias("most"))
    weights = (pairs.join(counts.join(most, "left"), ["left", "right"])
               .select("shard", "number", "count", (F.col("count") == F.col("most")).alias("best")))

    kept = [field for field in table.schema if field.name not in ("shard", "links", "pairs")]
    added = ("n_links", "n_best", "count_sum")

    def weigh(documents: pa.Table, weights: pa.Table) -> pa.Table:
        size = weights.num_rows
        values = np.zeros((size, 2), np.int64)
        values[weights.column("number").to_numpy()] = np.stack(
            [weights.column("best").to_numpy(), weights.column("count").to_numpy()], axis=1)
        kind = np.uint16 if size <= 1 << 16 else np.uint32
        sums = []
        for packed in documents.column("links"):
            links = np.frombuffer(packed.as_py(), kind)
            sums.append((len(links), *values[links].sum(axis=0).tolist()))
        result = documents.select([field.name for field in kept])
        for name, column in zip(added, zip(*sums)):
            result = result.append_column(name, pa.array(column, pa.int64()))
        return result

    return table.groupBy("shard").cogroup(weights.groupBy("shard")).applyInArrow(
        weigh, StructType([*kept, *(StructField(name, LongType()) for name in added)]))
