"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning and exact verification.

Documents are compared by their sets of word shingles.  Equal sets form a class, of which one
document goes on.  Documents whose MinHash signatures agree in a band are candidates; their
signatures are compared in batches, and a pair is dropped as soon as the posterior probability that
it is similar enough falls under the chosen miss probability.  What is left is verified on the full
sets.

A large group of near copies has too many pairs to look at.  First, each member of a band is only
compared with its most typical member, which shares the bands of most others, as the original of a
group does; the best of these partners is verified, and this joins nearly all of a group.  Then only
pairs between different components are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import parts
from tessera.llm.components import components
from tessera.llm.stored import stored
from tessera.llm.words import WordHashes, runs_of

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
BATCH = 16

PART_BYTES = 8 << 20

#: Members of one band that a task compares with each other; larger bands are split.
BLOCK = 1000


def shingles(text: bytes, hashes: WordHashes) -> np.ndarray:
    """The sorted set of fingerprints of a text's shingles, letters A to Z in lower case.  A text of
    fewer words is one shingle; one without words has none."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    return np.unique(runs_of(hashes.of(words), min(len(words), SHINGLE_WORDS)) + np.uint64(
        max(0, SHINGLE_WORDS - len(words))))


@lru_cache(maxsize=1)
def _hash_functions() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(20_240_501)
    return (draw.integers(0, 1 << 31, (HASHES, 1), np.uint32) * np.uint32(2) + np.uint32(1),
            draw.integers(0, 1 << 32, (HASHES, 1), np.uint32))


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    factors, terms = _hash_functions()
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    mixed = (found >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(mixed), 2048):
        np.minimum(low, (factors * mixed[start:start + 2048] + terms).min(axis=1), out=low)
    return low


def least_matches(compared: int, similarity: float, miss: float) -> int:
    """The fewest equal values among ``compared`` for which the similarity still reaches
    ``similarity`` with a posterior probability of ``miss``, all similarities being equally likely
    beforehand."""
    below = 0.0
    for matches in range(compared + 1):
        below += (comb(compared + 1, matches) * similarity ** matches
                  * (1 - similarity) ** (compared + 1 - matches))
        if below >= miss:
            return matches
    return compared + 1


def matching(left: np.ndarray, right: np.ndarray, similarity: float, miss: float) -> np.ndarray:
    """Equal values in each pair of signatures, -1 for pairs dropped on the way."""
    matches = np.zeros(len(left), np.int32)
    alive = np.arange(len(left))
    for stop in range(BATCH, HASHES + 1, BATCH):
        part = slice(stop - BATCH, stop)
        matches[alive] += (left[alive, part] == right[alive, part]).sum(axis=1, dtype=np.int32)
        good = matches[alive] >= least_matches(stop, similarity, miss)
        matches[alive[~good]] = -1
        alive = alive[good]
    return matches


def _signatures(values: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), np.uint32).reshape(-1, HASHES)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut by the size of their texts, the column ``t``."""
    for batch in batches:
        for start, length in parts(batch.column("t"), PART_BYTES):
            yield batch.slice(start, length)


def shingle_classes(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id, n_shingles, set_digest, signature`` for each row; the last two are NULL without
    words."""
    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("t"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in _pieces(batches):
            sizes, digests, signatures = [], [], []
            for value in part.column("t"):
                found = shingles(value.as_py() or b"", hashes)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found) if len(found) else None)
                signatures.append(signature(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id"), "n_shingles": pa.array(sizes, pa.int64()),
                "set_digest": pa.array(digests, pa.binary()),
                "signature": pa.array(signatures, pa.binary())})

    return source.mapInArrow(describe, "id long, n_shingles long, set_digest binary, "
                                       "signature binary")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets have at least ``percent`` of their union in common."""
    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        result = []
        for a, b in zip(left, right):
            a, b = (np.frombuffer(x.as_py(), np.uint64) for x in (a, b))
            common = len(np.intersect1d(a, b, assume_unique=True))
            result.append(100 * common >= percent * (len(a) + len(b) - common))
        return pa.array(result, pa.bool_())

    return (pairs.join(sets.withColumnsRenamed({"id": "a", "shingles": "left"}), "a")
            .join(sets.withColumnsRenamed({"id": "b", "shingles": "right"}), "b")
            .where(linked("left", "right")).select("a", "b"))


def _partners(members: DataFrame, signatures: DataFrame, percent: int, miss: float) -> DataFrame:
    """``a, b``: for each member, the most similar of the most typical members of its bands."""
    @F.arrow_udf("int")
    def matches(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(matching(_signatures(left), _signatures(right), percent / 100, miss))

    typical = members.groupBy("id").agg(F.sum("n").alias("met"))
    chosen = (members.join(typical, "id").groupBy("band")
              .agg(F.max_by("id", F.struct("met", "id")).alias("b")))
    pairs = members.join(chosen, "band").where("id != b").select(F.col("id").alias("a"), "b")
    return (pairs.distinct()
            .join(signatures.withColumnsRenamed({"id": "a", "signature": "left"}), "a")
            .join(signatures.withColumnsRenamed({"id": "b", "signature": "right"}), "b")
            .select("a", "b", matches("left", "right").alias("n")).where("n >= 0")
            .groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b")))


def _links_in_block(table: pa.Table, percent: int, miss: float) -> pa.Table:
    """Links between components among documents that share a band, enough of them to connect what
    is linked.  A pair that shares several bands is looked at in the first of them only."""
    ids, roots, sides = (table.column(c).to_numpy().copy() for c in ("id", "root", "side"))
    place, other_side = table.column("place")[0].as_py(), sides.max()
    values = _signatures(table.column("signature"))
    bands = values.reshape(len(ids), BANDS, ROWS)
    sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
    sizes = np.array(list(map(len, sets)))
    starts = np.cumsum(sizes) - sizes
    distinct, members = np.unique(np.concatenate(sets), return_inverse=True)
    links = []
    for one in np.flatnonzero(sides == 0).tolist():
        others = np.flatnonzero((sides == other_side) & (roots != roots[one]))
        if not other_side:
            others = others[others > one]
        if place:
            earlier = (bands[others, :place] == bands[one, :place]).all(axis=2).any(axis=1)
            others = others[~earlier]
        similar = matching(np.broadcast_to(values[one], (len(others), HASHES)), values[others],
                           percent / 100, miss) >= 0
        if not similar.any():
            continue
        inside = np.zeros(len(distinct), np.int64)
        inside[members[starts[one]:starts[one] + sizes[one]]] = 1
        common = np.add.reduceat(inside[members], starts)
        for other in others[similar].tolist():
            together = sizes[one] + sizes[other] - common[other]
            if roots[other] != roots[one] and 100 * common[other] >= percent * together:
                links.append((ids[one], ids[other]))
                roots[roots == roots[other]] = roots[one]
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T.copy()), names=["a", "b"])


def _links_between(members: DataFrame, roots: DataFrame, documents: DataFrame, percent: int,
                   miss: float) -> DataFrame:
    """``a, b``: verified links between components, from all pairs that share a band.

    Members of a band are dealt to blocks, and each two blocks are a task.  A large component has blocks
    of its own, which are compared with those of others only: so the copies of a member grow with the
    documents outside its component, not with the band.
    """
    placed = members.drop("n").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    large = F.col("n") >= BLOCK
    sizes = placed.groupBy("band", "root").agg(F.count("*").alias("n"))
    open_bands = (sizes.groupBy("band").agg(F.count("*").alias("roots"),
                                            F.coalesce(F.sum(F.when(~large, F.col("n"))), F.lit(0)).alias("rest"))
                  .where("roots > 1"))
    block = F.when(large, F.struct("root", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BLOCK)).alias("part"))
                   ).otherwise(F.struct(F.lit(None).cast("long").alias("root"), F.pmod(
                       F.xxhash64("root"), F.ceil(F.col("rest") / BLOCK)).alias("part")))
    dealt = (placed.join(sizes.join(open_bands, "band"), ["band", "root"])
             .select("id", "root", "band", "place", block.alias("block")))
    blocks = stored(dealt.select("band", "block").distinct(), "blocks")
    pairs = (blocks.toDF("band", "low").join(blocks.toDF("band", "high"), "band")
             .where("low <= high AND (low.root IS NULL OR NOT low.root <=> high.root)"))
    sides = F.array(F.struct(F.col("low").alias("block"), F.lit(0).alias("side")),
                    F.struct(F.col("high").alias("block"), F.lit(1).alias("side")))
    wanted = (pairs.withColumn("of", F.explode(F.when(F.col("low") == F.col("high"), F.slice(sides, 1, 1))
                                               .otherwise(sides)))
              .select("band", "low", "high", "of.block", "of.side"))
    compared = dealt.join(wanted, ["band", "block"]).drop("block").join(documents, "id")
    return compared.groupBy("band", "low", "high").applyInArrow(
        lambda table: _links_in_block(table, percent, miss), "a long, b long")


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          percent: int = 75, miss: float = 1e-6) -> DataFrame:
    """Near-duplicate groups: ``key``, ``n_shingles``, ``component_id`` (the smallest key that can
    be reached over links) and ``kept`` (whether that is the row itself).

    Two documents are linked if their sets of 5-word shingles have at least ``percent`` of their
    union in common.  A pair right at the limit shares no band with a probability of 5 in a
    million, and is pruned with one of about ``miss``.  Documents without words are linked with
    nothing.  ``key`` is an integer; rows with equal keys are one document's, each with its result.
    """
    described = stored(shingle_classes(docs, key, text), "signatures")
    classes = stored(described.where("set_digest IS NOT NULL").groupBy("set_digest")
                     .agg(F.min_by(F.struct("id", "signature"), "id").alias("first"))
                     .select("set_digest", "first.*"), "classes")
    signatures = classes.select("id", "signature")

    bands = F.array(*[F.xxhash64(F.lit(band), F.substring("signature", 4 * ROWS * band + 1, 4 * ROWS))
                      for band in range(BANDS)])
    all_members = signatures.select("id", F.posexplode(bands).alias("place", "band"))
    shared = all_members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(all_members.join(shared, "band"), "bands")

    candidates = members.select("id").distinct()
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("t"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in _pieces(batches):
            found = [shingles(value.as_py() or b"", hashes).tobytes() for value in part.column("t")]
            yield pa.RecordBatch.from_pydict({"id": part.column("id"),
                                              "shingles": pa.array(found, pa.binary())})

    sets = stored(texts.join(candidates, "id", "left_semi")
                  .mapInArrow(build, "id long, shingles binary"), "sets")

    links = stored(verified(_partners(members, signatures, percent, miss), sets, percent), "pairs")
    roots = components(links)
    more = _links_between(members, roots, sets.join(signatures, "id"), percent, miss)
    roots = components(roots.toDF("a", "b").union(more))

    reached = (classes.select("set_digest", F.col("id").alias("first"))
               .join(roots.toDF("first", "root"), "first", "left")
               .select("set_digest", F.coalesce("root", "first").alias("root")))
    return (described.select("id", "n_shingles", "set_digest").join(reached, "set_digest", "left")
            .select(F.col("id").alias(key), "n_shingles",
                    F.coalesce("root", "id").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))
