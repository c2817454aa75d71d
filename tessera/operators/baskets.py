"""Items that are found together in baskets more often than their popularity explains."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.columns import col
from tessera.llm.stored import stored
from tessera.operators.windows import positions

# Send the functions by value: workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Items of a basket that one task pairs with as many others at a time.
BLOCK = 256
#: Pairs that a task lists at a time, and different pairs whose counts it holds before it passes them on.
LISTED = 1 << 22
HELD = 1 << 22


def _list_pairs(codes: np.ndarray, sizes: np.ndarray, split: np.ndarray) -> np.ndarray:
    """Both codes of every pair in one number.  A row's first ``split`` items are paired with its others;
    if that is 0, each item is paired with those after it."""
    begin = np.repeat(np.cumsum(sizes) - sizes, sizes)
    position = np.arange(len(codes)) - begin
    size, split = np.repeat(sizes, sizes), np.repeat(split, sizes)
    start = np.where(split > 0, split, position + 1)
    others = np.where((split == 0) | (position < split), size - start, 0)
    second = np.arange(others.sum()) + np.repeat(begin + start - (np.cumsum(others) - others), others)
    return np.repeat(codes << 32, others) | codes[second]


def _add_up(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each of the sorted pairs once, with the sum of its counts."""
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[first], np.add.reduceat(counts, first) if len(first) else counts


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``a, b, n``: how many rows of ``items, split`` hold each pair.  A pair can come again later."""
    known, pairs, counts = None, np.empty(0, np.int64), np.empty(0, np.int64)

    def found() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([known.take(pa.array(pairs >> 32)),
                                           known.take(pa.array(pairs & 0xFFFFFFFF)), pa.array(counts)],
                                          ["a", "b", "n"])

    for batch in batches:
        items, split = batch.column("items"), batch.column("split").to_numpy()
        sizes = pc.list_value_length(items).to_numpy().astype(np.int64)
        coded = items.flatten().dictionary_encode()
        known = coded.dictionary.slice(0, 0) if known is None else known
        fresh = coded.dictionary.filter(pc.invert(pc.is_in(coded.dictionary, value_set=known)))
        known = pa.concat_arrays([known, fresh])
        numbers = pc.index_in(coded.dictionary, value_set=known).to_numpy().astype(np.int64)
        codes = numbers[coded.indices.to_numpy()]
        ends = np.cumsum(sizes)
        listed = np.cumsum(np.where(split > 0, split * (sizes - split), sizes * (sizes - 1) // 2))
        row = 0
        while row < len(sizes):
            before = listed[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(listed, before + LISTED, "right")))
            own = _list_pairs(codes[ends[row] - sizes[row]:ends[stop - 1]], sizes[row:stop], split[row:stop])
            own.sort()
            own, times = _add_up(own, np.ones(len(own), np.int64))
            pairs, counts = np.concatenate([pairs, own]), np.concatenate([counts, times])
            order = np.argsort(pairs, kind="stable")
            pairs, counts = _add_up(pairs[order], counts[order])
            if len(pairs) > HELD:
                yield found()
                pairs, counts = pairs[:0], counts[:0]
            row = stop
    if len(pairs):
        yield found()


def _list_by_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``a, others``: the counted pairs, in one row for each first item with all that it was found with."""
    for found in _count_pairs(batches):
        first = found.column("a")
        starts = np.flatnonzero(np.diff(first.dictionary_encode().indices.to_numpy(), prepend=-1))
        others = pa.StructArray.from_arrays([found.column("b"), found.column("n")], ["b", "n"])
        ends = pa.array(np.append(starts, len(first)), pa.int32())
        yield pa.RecordBatch.from_arrays([first.take(pa.array(starts)), pa.ListArray.from_arrays(ends, others)],
                                         ["a", "others"])


def filled_baskets(lines: DataFrame, basket: str, item: str) -> DataFrame:
    """``basket, items``: each basket's different items, sorted."""
    return lines.groupBy(col(basket).alias("basket")).agg(F.sort_array(F.collect_set(col(item))).alias("items"))


def pair_counts(baskets: DataFrame) -> DataFrame:
    """``a, b, n_together``: the number of ``basket, items`` rows that hold both items, for ``a < b``.

    A basket's items are cut into blocks, and each two blocks are a row of their own before they are
    paired, so the pairs of a very large basket are spread over tasks.  Tasks count pairs as numbers, many
    at a time, and pass on only counts, in one row for each first item.
    """
    last = F.ceil(F.size("items") / BLOCK) - 1
    blocks = F.transform(F.sequence(F.lit(0).cast("long"), last),
                         lambda n: F.slice("items", (n * BLOCK + 1).cast("int"), BLOCK))
    dealt = (baskets.where(F.size("items") > 1).select("basket", blocks.alias("blocks"))
             .select("basket", "blocks", F.posexplode("blocks").alias("i", "left"))
             .select("basket", "i", "left", F.expr("slice(blocks, i + 1, size(blocks))").alias("rest"))
             .select("basket", "i", "left", F.posexplode("rest").alias("j", "right")))
    spread = dealt.repartition("basket", "i", "j").select(
        F.when(F.col("j") == 0, F.col("left")).otherwise(F.concat("left", "right")).alias("items"),
        F.when(F.col("j") == 0, 0).otherwise(F.size("left")).cast("long").alias("split"))
    kind = baskets.schema["items"].dataType.elementType
    others = T.StructType([T.StructField("b", kind), T.StructField("n", T.LongType())])
    counted = spread.mapInArrow(_list_by_first, T.StructType([
        T.StructField("a", kind), T.StructField("others", T.ArrayType(others))]))
    return (counted.repartition("a").select("a", F.inline("others")).groupBy("a", "b")
            .agg(F.sum("n").alias("n_together")))


def surprise(both: Column, first: Column, second: Column, total: Column) -> Column:
    """The log-likelihood ratio of two items against independence, from the numbers of baskets with both,
    with each, and of all: 2 * sum(observed * ln(observed / expected)) over the four kinds of baskets."""
    cells = [(both, first * second), (first - both, first * (total - second)),
             (second - both, (total - first) * second),
             (total - first - second + both, (total - first) * (total - second))]
    return 2 * sum((F.when(seen > 0, seen * F.ln(seen * total / expected)).otherwise(0.0)
                    for seen, expected in cells), F.lit(0.0))


def numbered_items(lines: DataFrame, item: str) -> DataFrame:
    """``item, code``: the different items, numbered in their own order.  They are stored, so that a join
    knows how few they are and leaves the lines where they are."""
    items = lines.select(col(item).alias("item")).where("item IS NOT NULL").distinct()
    numbered = positions(items, [F.asc("item")], name="code", num_partitions=16)
    return stored(numbered.select("item", F.col("code").cast("int").alias("code")), "items")


def best_pairs(lines: DataFrame, basket: str, item: str, most: int = 5) -> DataFrame:
    """``a, b, rank, n_together, lift, score``: for each item ``a`` the ``most`` others that are most
    clearly found in the same baskets (see :func:`companions`)."""
    baskets = filled_baskets(lines, basket, item)
    total = F.lit(float(lines.select(col(basket)).distinct().count()))
    sizes = (baskets.select(F.explode("items").alias("code")).groupBy("code")
             .agg(F.count("*").cast("double").alias("n")))
    pairs = (pair_counts(baskets)
             .join(sizes.toDF("a", "n_a"), "a").join(sizes.toDF("b", "n_b"), "b")
             .where(F.col("n_together") * total > F.col("n_a") * F.col("n_b"))
             .withColumn("score", F.round(surprise(F.col("n_together").cast("double"), F.col("n_a"),
                                                   F.col("n_b"), total), 6))
             .withColumn("lift", F.col("n_together") * total / (F.col("n_a") * F.col("n_b"))))
    both = pairs.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))),
                        "n_together", "lift", "score")
    best = Window.partitionBy("a").orderBy(F.desc("score"), "b")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def companions(lines: DataFrame, basket: str, item: str, most: int = 5) -> DataFrame:
    """``item, rank, companion_code, n_together, lift, score``: for each item the ``most`` others that
    are most clearly found in the same baskets.

    Only pairs with a lift above 1 count, those found together more often than independent items would
    be.  ``score`` is their :func:`surprise`, to six decimal places; ties go to the smaller code.
    Items are numbers until the end, as these are passed on and added up faster than texts.
    """
    names = numbered_items(lines, item)
    coded = lines.select(col(basket).alias("basket"), col(item).alias("item")).join(names, "item", "left")
    return (best_pairs(coded, "basket", "code", most)
            .join(names.toDF(item, "a"), "a").join(names.toDF("companion_code", "b"), "b")
            .select(col(item), "rank", "companion_code", "n_together", "lift", "score"))
