"""Running numbers over a table that no single task could sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keypool.llm.common import fresh_name, saved


def numbered(df: DataFrame, keys: list, name: str = "number") -> DataFrame:
    """``df`` saved with a running number from 0 in the column ``name``.

    Rows follow ``keys``; without keys they stay where they are.  Tasks hold
    ranges of keys, so rows that share their first key are spread as long as a
    later one differs.  A task numbers its own rows; what it has to add is the
    count of rows before it, from one row per task.
    """
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys) if keys else df
    place, task, before = (fresh_name(df, c) for c in ("place", "task", "before"))
    # The identifier holds the task in its upper 31 bits and the row within the task in the rest.
    rows = saved(ordered.withColumn(place, F.monotonically_increasing_id()), "numbered")
    rows = rows.withColumn(task, F.shiftright(place, 33))
    earlier = Window.orderBy(task).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(task).agg(F.count("*").alias(before))
    starts = starts.select(task, F.coalesce(F.sum(before).over(earlier), F.lit(0)).alias(before))
    number = F.col(before) + F.col(place).bitwiseAND((1 << 33) - 1)
    return rows.join(F.broadcast(starts), task).withColumn(name, number).drop(place, task, before)
