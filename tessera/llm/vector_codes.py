"""Vectors compressed to short codes: each part of a vector becomes the number of its nearest entry in
a codebook, which k-means finds in whole numbers.

Each shard of vectors keeps a metric tree for every part.  Trees grow from the middle outwards: the
points gather round far-apart anchors, anchors merge upwards into larger balls, and each of them is
split again below.  A ball knows the sum and the number of its points.  Entries are looked up from the
top, and a ball inherits only those that can be nearest to a point of the ball above it; once a single
entry is left, the whole ball counts for it without a look at its points.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.stored import stored

SHARD_ROWS = 4096
LEAF = 128

#: Squared distances between whole numbers up to this size stay exact in floating point.
LARGEST = 1 << 22

TREE = ("points", "balls", "radii", "sums")


def whole_numbers(vectors: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """The rows whose vector and all its components are there and finite, and ``floor(scale * x)`` of
    their components."""
    sizes = np.diff(vectors.offsets.to_numpy())
    there = vectors.is_valid().to_numpy(zero_copy_only=False)
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    sizes = np.where(there, sizes, 0)
    bad = np.r_[0, np.cumsum(~np.isfinite(flat))]
    ends = np.cumsum(sizes)
    rows = np.flatnonzero(there & (bad[ends] == bad[ends - sizes]))
    lengths = np.unique(sizes[rows])
    if len(lengths) > 1:
        raise ValueError(f"vectors have different lengths: {lengths.tolist()}")
    width = int(lengths[0]) if len(lengths) else 0
    places = (ends - sizes)[rows][:, None] + np.arange(width)
    numbers = np.floor(scale * flat[places])
    if numbers.size and np.abs(numbers).max() > LARGEST:
        raise ValueError(f"a scaled component is larger than {LARGEST}")
    return rows, numbers.astype(np.int32)


def nearest_anchors(points: np.ndarray, count: int) -> np.ndarray:
    """The anchor of each point.  Each new anchor is the point farthest from its own one, and takes the
    points that are nearer to it; those within half the way to the new anchor can't be."""
    anchors = [0]
    owner = np.zeros(len(points), np.int64)
    distance = np.linalg.norm(points - points[0], axis=1)
    for new in range(1, count):
        far = int(distance.argmax())
        if not distance[far]:
            break
        half = np.linalg.norm(points[anchors] - points[far], axis=1) / 2
        asked = np.flatnonzero(distance > half[owner])
        now = np.linalg.norm(points[asked] - points[far], axis=1)
        taken = asked[now < distance[asked]]
        distance[taken] = now[now < distance[asked]]
        owner[taken] = new
        anchors.append(far)
    return owner


def grow(points: np.ndarray, members: np.ndarray) -> np.ndarray | tuple:
    """A tree over some points: an array of points, or a pair of trees."""
    if len(members) <= LEAF:
        return members
    owner = nearest_anchors(points[members], ceil(sqrt(len(members))))
    order = np.argsort(owner, kind="stable")
    groups = np.split(members[order], np.flatnonzero(np.diff(owner[order])) + 1)
    if len(groups) == 1:
        return members  # all points are equal
    trees: list = [grow(points, group) for group in groups]
    centres = np.array([points[group].mean(axis=0) for group in groups])
    radii = np.array([np.linalg.norm(points[group] - centre, axis=1).max()
                      for group, centre in zip(groups, centres)])
    sizes = np.array(list(map(len, groups)))
    # The two balls that fit into the smallest common ball merge first.
    reach = np.linalg.norm(centres[:, None] - centres, axis=2) + radii[:, None] + radii
    np.fill_diagonal(reach, np.inf)
    for _ in range(len(groups) - 1):
        a, b = divmod(int(reach.argmin()), len(groups))
        trees[a] = (trees[a], trees[b])
        radii[a] = reach[a, b] / 2
        centres[a] = (sizes[a] * centres[a] + sizes[b] * centres[b]) / (sizes[a] + sizes[b])
        sizes[a] += sizes[b]
        reach[b] = reach[:, b] = np.inf
        others = np.isfinite(reach[a])
        reach[a, others] = reach[others, a] = (
            np.linalg.norm(centres[others] - centres[a], axis=1) + radii[others] + radii[a])
    return trees[a]


class BallTree:
    """Balls over ``points``, which stand in the order of the tree: ``balls`` holds the first point,
    the end, and the places of the two balls inside, 0 for none."""

    def __init__(self, points: np.ndarray, balls: np.ndarray, radii: np.ndarray, sums: np.ndarray):
        self.points, self.balls, self.radii, self.sums = points, balls, radii, sums

    @classmethod
    def over(cls, points: np.ndarray) -> tuple[BallTree, np.ndarray]:
        """The tree, and the original places of its points."""
        order: list[np.ndarray] = []
        balls: list[list[int]] = []

        def lay_out(tree: np.ndarray | tuple, at: int) -> int:
            ball = [at, at, 0, 0]
            balls.append(ball)
            if isinstance(tree, tuple):
                for side in (0, 1):
                    ball[2 + side] = len(balls)
                    ball[1] = lay_out(tree[side], ball[1])
            else:
                order.append(tree)
                ball[1] = at + len(tree)
            return ball[1]

        lay_out(grow(points.astype(np.float64), np.arange(len(points))), 0)
        places = np.concatenate(order)
        points = points[places]
        before = np.r_[np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, axis=0, dtype=np.int64)]
        spans = np.array(balls, np.int32)
        sums = before[spans[:, 1]] - before[spans[:, 0]]
        centres = sums / (spans[:, 1] - spans[:, 0])[:, None]
        radii = np.array([sqrt(((points[a:b] - centre) ** 2).sum(axis=1).max())
                          for (a, b), centre in zip(spans[:, :2].tolist(), centres)])
        return cls(points, spans, radii, sums), places

    def owned(self, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Which entry is nearest, the lowest of equals, for each point exactly once: pairs of first
        and last places with their entries and their sums."""
        entries = entries.astype(np.float64)
        squares = (entries ** 2).sum(axis=1)
        turned = -2 * entries.T
        apart = np.sqrt(np.maximum(0, squares[:, None] + entries @ turned + squares))
        level, listed = np.zeros(1, np.int64), np.ones((1, len(entries)), bool)
        while len(level):
            spans = self.balls[level]
            centres = self.sums[level] / (spans[:, 1] - spans[:, 0])[:, None]
            cost = np.where(listed, squares + centres @ turned, np.inf)
            best = cost.argmin(axis=1)
            # An entry goes if even the point of the ball nearest to it is nearer to the best one.
            lead = cost - cost[np.arange(len(level)), best][:, None]
            slack = 1e-3 + 1e-12 * (squares.max() + (centres ** 2).sum(axis=1)[:, None])
            listed &= lead <= 2 * self.radii[level][:, None] * apart[best] * (1 + 1e-9) + slack
            alone = listed.sum(axis=1) == 1
            yield spans[alone, :2], best[alone], self.sums[level[alone]]

            for ball in np.flatnonzero(~alone & (spans[:, 2] == 0)).tolist():
                start, stop = spans[ball, :2].tolist()
                near = np.flatnonzero(listed[ball])
                cost = self.points[start:stop].astype(np.float64) @ turned[:, near]
                cost += squares[near]
                places = np.arange(start, stop)
                yield (np.stack([places, places + 1], axis=1), near[cost.argmin(axis=1)],
                       self.points[start:stop])
            inner = ~alone & (spans[:, 2] > 0)
            level = spans[inner, 2:].reshape(-1).astype(np.int64)
            listed = np.repeat(listed[inner], 2, axis=0)

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number and the sum of each entry's points."""
        spans, best, parts = map(np.concatenate, zip(*self.owned(entries)))
        order = np.argsort(best, kind="stable")
        starts = np.flatnonzero(np.diff(best[order], prepend=-1))
        used = best[order[starts]]
        counts, sums = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
        counts[used] = np.add.reduceat((spans[:, 1] - spans[:, 0])[order], starts)
        sums[used] = np.add.reduceat(parts[order], starts, axis=0, dtype=np.int64)
        return counts, sums

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry of each point, and its squared distance."""
        found = np.zeros(len(self.points), np.int64)
        for spans, best, _ in self.owned(entries):
            sizes = spans[:, 1] - spans[:, 0]
            found[np.repeat(spans[:, 0] - np.cumsum(sizes) + sizes, sizes)
                  + np.arange(sizes.sum())] = np.repeat(best, sizes)
        return found, ((self.points.astype(np.int64) - entries[found]) ** 2).sum(axis=1)


def build_trees(vectors: DataFrame, vector: str, parts: int, scale: float) -> DataFrame:
    """Shards of up to ``SHARD_ROWS`` vectors, a row each: ``rows`` (all columns but the vector),
    ``places`` (the row of each point, a tree after the other) and ``trees``."""
    others = [name for name in vectors.columns if name != vector]
    schema = T.StructType([
        T.StructField("rows", T.ArrayType(T.StructType([vectors.schema[name] for name in others]))),
        T.StructField("places", T.BinaryType()),
        T.StructField("trees", T.ArrayType(T.StructType([
            T.StructField(name, T.BinaryType()) for name in TREE])))])

    packed = pa.list_(pa.struct([(name, pa.binary()) for name in TREE]))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SHARD_ROWS):
                shard = batch.slice(start, SHARD_ROWS)
                rows, numbers = whole_numbers(shard.column(vector), scale)
                if not len(rows):
                    continue
                made = [BallTree.over(part) for part in np.split(numbers, parts, axis=1)]
                kept = shard.select(others).take(pa.array(rows)).to_struct_array()
                trees = [{name: getattr(tree, name).tobytes() for name in TREE} for tree, _ in made]
                places = np.concatenate([places for _, places in made]).astype("<i4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays([0, len(kept)], kept), pa.array([places], pa.binary()),
                     pa.array([trees], packed)], ["rows", "places", "trees"])

    return vectors.mapInArrow(build, schema)


def _trees(packed: pa.ListScalar) -> list[BallTree]:
    opened = []
    for tree in packed.as_py():
        balls = np.frombuffer(tree["balls"], np.int32).reshape(-1, 4)
        size = int(balls[0, 1])
        opened.append(BallTree(np.frombuffer(tree["points"], np.int32).reshape(size, -1), balls,
                               np.frombuffer(tree["radii"], np.float64),
                               np.frombuffer(tree["sums"], np.int64).reshape(len(balls), -1)))
    return opened


def _improved(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks after one more round: the means of the points of each entry, rounded down."""
    parts, size, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, size), np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for packed in batch.column("trees"):
                for part, tree in enumerate(_trees(packed)):
                    more, total = tree.totals(codebooks[part])
                    counts[part] += more
                    sums[part] += total
        used = np.flatnonzero(counts.reshape(-1))
        yield pa.RecordBatch.from_pydict({
            "entry": pa.array(used, pa.int64()), "n": counts.reshape(-1)[used],
            "sums": pa.array(list(sums.reshape(-1, width)[used]), pa.list_(pa.int64()))})

    totals = (trees.select("trees").mapInArrow(add_up, "entry long, n long, sums array<long>")
              .groupBy("entry").agg(F.sum("n"), *(F.sum(F.col("sums")[k]) for k in range(width))))
    better = codebooks.reshape(-1, width).copy()
    for entry, count, *sums in totals.toLocalIterator():
        better[entry] = np.array(sums, np.int64) // count
    return better.reshape(codebooks.shape)


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 4,
             size: int = 256, rounds: int = 4, scale: float = 1024.0) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``code`` (a byte per part: the number of its nearest codebook entry) and
    ``error`` (the squared distances to these entries, summed up) instead of the vector, and the
    codebooks: parts, entries, and whole-number components.

    Components count as ``floor(scale * x)``.  A vector that is NULL, or has a component that is NULL
    or not finite, is left out.  The codebooks start from the ``size`` vectors with the smallest keys
    (equal keys: the smallest vectors) and improve ``rounds`` times; an entry without vectors stays as
    it is, and of equally near entries the first counts.  Other columns are kept, but for those named
    ``code`` and ``error``.  No vectors give no codes and empty codebooks.

    Raises ``ValueError`` for vectors of different lengths, a length that the parts don't divide, more
    than 256 entries, and scaled components over 4 million.
    """
    if size > 256:
        raise ValueError("a code has one byte per part: 256 entries at most")
    source = vectors.drop("code", "error")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    first = (source.where(finite).select(vector).toDF("v") if key == vector else
             source.where(finite).select(key, F.col(vector).alias("v"))).orderBy(key, "v").limit(size)
    start = [row.v for row in first.collect()]
    width = len(start[0]) if start else parts
    if width % parts:
        raise ValueError(f"{parts} equal parts can't be cut from {width} components")
    codebooks = np.floor(scale * np.array(start, np.float64).reshape(-1, width)).astype(np.int64)
    codebooks = codebooks.reshape(-1, parts, width // parts).transpose(1, 0, 2).copy()

    trees = stored(build_trees(source, vector, parts, scale), "vector-trees")
    for _ in range(rounds if start else 0):
        codebooks = _improved(trees, codebooks)

    others = [field for field in source.schema if field.name != vector]
    schema = T.StructType([*others, T.StructField("code", T.BinaryType()),
                           T.StructField("error", T.LongType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, places, packed in zip(*(batch.column(c) for c in ("rows", "places", "trees"))):
                rows = rows.values
                order = np.frombuffer(places.as_py(), np.int32).reshape(parts, -1)
                codes, error = np.zeros((len(rows), parts), np.uint8), np.zeros(len(rows), np.int64)
                for part, tree in enumerate(_trees(packed)):
                    found, distance = tree.nearest(codebooks[part])
                    codes[order[part], part] = found
                    error[order[part]] += distance
                yield pa.RecordBatch.from_arrays(
                    [*rows.flatten(), pa.array([code.tobytes() for code in codes], pa.binary()),
                     pa.array(error)], schema.names)

    return trees.mapInArrow(encode, schema), codebooks
