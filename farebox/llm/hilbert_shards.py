"""Shards along a Hilbert curve through document metadata.

Language, source and size are each cut into steps that hold about equally many documents.
The cells so formed are ordered along a Hilbert curve, which keeps neighbours in any of the
three dimensions close together. Runs of that order are the shards, so a filter on any
dimension has to open only some of them.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.keys import sequence_numbers
from farebox.workspace import Workspace, settled

# Each dimension is cut into 2^BITS steps.
BITS = 4


def hilbert_index(point: tuple[int, ...], bits: int) -> int:
    """A point's place on the Hilbert curve through a cube with ``2^bits`` steps a side (Skilling, 2004)."""
    at, sides = list(point), len(point)
    bit = 1 << (bits - 1)
    while bit > 1:
        for side in range(sides):
            if at[side] & bit:
                at[0] ^= bit - 1
            else:
                swapped = (at[0] ^ at[side]) & (bit - 1)
                at[0] ^= swapped
                at[side] ^= swapped
        bit >>= 1
    for side in range(1, sides):
        at[side] ^= at[side - 1]
    flip, bit = 0, 1 << (bits - 1)
    while bit > 1:
        if at[-1] & bit:
            flip ^= bit - 1
        bit >>= 1
    index = 0
    for place in range(bits - 1, -1, -1):
        for value in at:
            index = index << 1 | ((value ^ flip) >> place & 1)
    return index


def value_cuts(rows: DataFrame, column: str, steps: int, work: Workspace) -> list[str]:
    """First values of up to ``steps`` runs of a column's values that hold about equally many rows.

    Values are compared whole. Each is counted once, and running counts are summed inside range
    partitions and shifted by the partitions before, so neither many nor frequent values
    gather in one task.
    """
    counted = rows.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    ranged = work.save(counted.repartitionByRange("value").withColumn("part", F.spark_partition_id()), "values")
    parts = ranged.groupBy("part").agg(F.sum("rows").alias("held"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    shifted = parts.select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("shift"), F.sum("held").over(Window.partitionBy()).alias("all"))
    within = F.sum("rows").over(Window.partitionBy("part").orderBy("value")) - F.col("rows")
    before = ranged.withColumn("within", within).join(F.broadcast(shifted), "part")
    step = F.floor((F.col("shift") + F.col("within")) * steps / F.col("all"))
    return sorted(row.first for row in before.groupBy(step).agg(F.min("value").alias("first")).select("first").collect())


def hilbert_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` per document; ``size`` is the text's bytes plus 1.

    Shards hold equally many documents, at most one more or less; slots number a shard's
    documents from 0 in curve order, equal texts of a cell next to each other. NULL counts
    as empty in every column.
    """
    with Workspace(docs.sparkSession, "hilbert") as work:
        return settled(_placed(docs, shards, work), "shards")


def _placed(docs: DataFrame, shards: int, work: Workspace) -> DataFrame:
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    rows = docs.select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        *(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source")),
    )
    rows = work.save(rows, "metadata")
    steps = 1 << BITS
    shares = [k / steps for k in range(1, steps)]
    sizes = rows.agg(F.percentile_approx("size", shares, 1000)).first()[0] or []  # none in an empty table
    # A cut is the first size of its step; the equal cuts of a frequent size count once.
    cuts = {"size": [size + 1 for size in sorted(set(sizes))]}
    cuts |= {name: value_cuts(rows, name, steps, work)[1:] for name in ("lang", "source")}

    def step(column: str) -> Column:
        return sum(((F.col(column) >= cut).cast("int") for cut in cuts[column]), F.lit(0))

    cube = product(range(steps), repeat=3)
    curve = F.array(*(F.lit(hilbert_index(point, BITS)) for point in cube))
    cell = (step("lang") * steps + step("source")) * steps + step("size")
    placed = rows.select("doc_id", "size", "text_crc32", F.get(curve, cell).alias("cell"))
    numbered = sequence_numbers(placed, ["cell", "text_crc32", "doc_id"], "place", work)
    total = rows.count()
    # The first `more` shards hold one document more than the others.
    each, more = divmod(total, shards)
    place, longer = F.col("place") - 1, more * (each + 1)
    shard = F.when(place < longer, F.floor(place / (each + 1))).otherwise(
        more + F.floor((place - longer) / F.lit(max(each, 1)))
    )
    start = F.col("shard") * each + F.least("shard", F.lit(more))
    return numbered.withColumn("shard", shard.cast("int")).select(
        "doc_id", "size", "text_crc32", "shard", (place - start).cast("long").alias("slot")
    )
