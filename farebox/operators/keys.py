"""Gap-free sequence numbers over a global order, without a single-partition window.

``row_number()`` over a window with no partition runs in one task, which does not
scale. Instead:

1. every row gets a unique tie-breaker (``monotonically_increasing_id`` of the input),
   so even a sort key shared by a third of all rows can be split across partitions;
2. rows are range-partitioned and sorted within partitions by (order columns, tie);
   partition i then holds only keys below those of partition i+1;
3. each row's position inside its partition comes from a second
   ``monotonically_increasing_id`` taken after the sort;
4. the result is written as a Parquet table in the job's workspace, so the counts and
   the numbering read the same rows, also after an executor is lost, and the counts
   read only the partition column;
5. per-partition row counts (one row per partition) give each partition's offset with
   a running sum; that table is bounded by the partition count and is broadcast.

One shuffle of the rows (the range repartition) plus a tiny aggregate; the numbering
itself is a narrow projection. Rows equal in every order column get consecutive numbers
in an unspecified order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.workspace import Workspace

_PART = "__seq_part"
_POS = "__seq_pos"
_TIE = "__seq_tie"
_OFFSET = "__seq_offset"

# monotonically_increasing_id puts the partition index in the upper 31 bits.
_PARTITION_SHIFT = 33


def sequence_numbers(
    df: DataFrame, order_by: Sequence[Column | str], name: str, work: Workspace | None = None
) -> DataFrame:
    """``df`` with a bigint column ``name`` numbering all rows 1..N in ``order_by`` order.

    ``order_by`` items are ascending with NULLs first unless given as sort Columns.
    The result reads a table in ``work``; without one, that table stays until the
    application ends.
    """
    work = work or Workspace(df.sparkSession, "keys")
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = (
        df.withColumn(_TIE, F.monotonically_increasing_id())
        .repartitionByRange(*keys, F.col(_TIE))
        .sortWithinPartitions(*keys, F.col(_TIE))
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), _PARTITION_SHIFT))
        .drop(_TIE)
    )
    pinned = work.save(ranged, "ranged")
    counts = pinned.groupBy(_PART).agg(F.count(F.lit(1)).alias("n"))
    # One row per partition: a global window over it is a few thousand rows at most.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(_OFFSET))
    numbered = pinned.join(F.broadcast(offsets), _PART, "inner")
    return numbered.withColumn(name, (F.col(_OFFSET) + F.col(_POS) + 1).cast("long")).drop(_PART, _POS, _OFFSET)
