"""Ordered scans over large groups, computed in two levels.

A plain window partitioned by a group key sends the whole group to one task,
so a group holding a third of the rows stalls one executor. These helpers
also split every group by a *block*: a coarse column that is monotone in the
scan order, such as the calendar day of a timestamp. Each (group, block) is
scanned by its own window; a second window over the small one-row-per-block
table carries totals and run boundaries across blocks, and is joined back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _join_back(df: DataFrame, small: DataFrame, cols: Sequence[str]) -> DataFrame:
    renamed = small.select(*[F.col(c).alias(f"_k_{c}") for c in cols],
                           *[c for c in small.columns if c not in cols])
    cond = F.lit(True)
    for c in cols:
        cond = cond & df[c].eqNullSafe(renamed[f"_k_{c}"])
    out = df.join(renamed, cond, "left")
    return out.drop(*[f"_k_{c}" for c in cols])


def prefix_sum(df: DataFrame, by: Sequence[str], block: str, order: Sequence[Column],
               value: Column, out: str, descending: bool = False) -> DataFrame:
    """Add ``out``: the running sum of ``value`` per ``by`` group in scan order.

    The scan order is ``block`` (descending when ``descending``) and then
    ``order`` within a block; ``order`` must agree with the block direction.
    """
    w_in = (Window.partitionBy(*by, block).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = df.withColumn("_local_sum", F.sum(value).over(w_in))
    totals = df.groupBy(*by, block).agg(F.sum(value).alias("_block_total"))
    block_order = F.col(block).desc() if descending else F.col(block).asc()
    w_blocks = (Window.partitionBy(*by).orderBy(block_order)
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (totals.withColumn("_offset", F.coalesce(F.sum("_block_total").over(w_blocks), F.lit(0)))
               .drop("_block_total"))
    joined = _join_back(local, offsets, [*by, block])
    return joined.withColumn(out, F.col("_offset") + F.col("_local_sum")).drop("_offset", "_local_sum")


def label_runs(df: DataFrame, by: Sequence[str], block: str, order: Sequence[str],
               carry: Sequence[str],
               breaks: Callable[[dict[str, Column], dict[str, Column]], Column],
               out: str = "run") -> DataFrame:
    """Add ``out``: the order key (a struct) of the first row of each row's run.

    Rows of a ``by`` group are scanned in ``order`` (ascending; ``block`` must
    be a monotone function of it). A row starts a new run when it is the
    group's first row or ``breaks(prev, cur)`` is true, where ``prev`` and
    ``cur`` map each ``carry`` column to the previous and current row's value.
    Grouping by ``by`` and ``out`` then yields one group per run.
    """
    fields = list(dict.fromkeys([*carry, *order]))
    w_in = Window.partitionBy(*by, block).orderBy(*order)
    base = df.withColumn("_rn", F.row_number().over(w_in))
    for c in fields:
        base = base.withColumn(f"_lag_{c}", F.lag(c).over(w_in))

    # Last row of each block, handed to the first row of the next block.
    last = (df.groupBy(*by, block)
            .agg(F.max_by(F.struct(*fields), F.struct(*order)).alias("_last")))
    w_blocks = Window.partitionBy(*by).orderBy(block)
    last = last.withColumn("_prev_last", F.lag("_last").over(w_blocks)).drop("_last")
    base = _join_back(base, last, [*by, block])

    first = F.col("_rn") == 1
    has_prev = F.when(first, F.col("_prev_last").isNotNull()).otherwise(F.lit(True))
    prev = {c: F.when(first, F.col("_prev_last")[c]).otherwise(F.col(f"_lag_{c}")) for c in fields}
    cur = {c: F.col(c) for c in fields}
    starts = ~has_prev | F.coalesce(breaks(prev, cur), F.lit(False))
    key = F.struct(*[F.col(c) for c in order])
    base = base.withColumn("_start_key", F.when(starts, key))

    w_run = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = base.withColumn("_run_in_block", F.last("_start_key", ignorenulls=True).over(w_run))

    # Runs that begin in an earlier block continue into this one.
    starts_per_block = base.groupBy(*by, block).agg(F.max("_start_key").alias("_block_start"))
    w_before = w_blocks.rowsBetween(Window.unboundedPreceding, -1)
    carried = (starts_per_block
               .withColumn("_carried", F.last("_block_start", ignorenulls=True).over(w_before))
               .drop("_block_start"))
    base = _join_back(base, carried, [*by, block])
    base = base.withColumn(out, F.coalesce("_run_in_block", "_carried"))
    drop = ["_rn", "_prev_last", "_start_key", "_run_in_block", "_carried"] + [f"_lag_{c}" for c in fields]
    return base.drop(*drop)
