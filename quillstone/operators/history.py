"""What changed over time: versions of a row, differences of two tables, runs of failures."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_intervals(states: DataFrame, key: str, at: str, compared: Sequence[str]) -> DataFrame:
    """The versions of each ``key`` with the time each held: adds version, valid_from, valid_to.

    ``states`` has one row per key and time ``at``. A state opens a version when it is the
    key's first or differs from the one before in any of ``compared`` (NULL equals NULL);
    returning to older values is a change like any other. ``valid_to`` is the next version's
    start, NULL for the one that still holds."""
    order = Window.partitionBy(key).orderBy(at)
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_before.{c}")) for c in compared])
    before = F.lag(F.struct(*compared)).over(order)
    opened = states.withColumn("_before", before).filter(F.col("_before").isNull() | ~same).drop("_before")
    return opened.withColumns({"version": F.row_number().over(order), "valid_from": F.col(at),
                               "valid_to": F.lead(at).over(order)})


def table_difference(before: DataFrame, after: DataFrame, keys: Sequence[str], compared: Sequence[str]) -> DataFrame:
    """Rows that differ between two versions of a table with one row per ``keys``.

    Returns the keys, change ('added', 'removed' or 'changed') and both versions of the
    compared columns as structs ``before`` and ``after``, NULL on a side without the key. NULL
    keys match each other, so the sides are grouped together rather than joined."""
    row = F.struct(*compared)
    nothing = F.lit(None).cast(before.select(row.alias("r")).schema["r"].dataType)
    sides = before.select(*keys, row.alias("before"), nothing.alias("after")).unionByName(
        after.select(*keys, nothing.alias("before"), row.alias("after")))
    both = sides.groupBy(*keys).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return both.filter(~F.col("before").eqNullSafe(F.col("after"))).withColumn("change", change)


def unbroken_runs(rows: DataFrame, keys: Sequence[str], order_by: str, holds: Column) -> DataFrame:
    """The rows for which ``holds`` is true, numbered by unbroken series of them.

    Adds ``run`` (from 1 within the keys) and ``next_at``, the ``order_by`` value of the key's
    next row of any kind."""
    order = Window.partitionBy(*keys).orderBy(order_by)
    marked = rows.withColumn("_holds", F.coalesce(holds, F.lit(False)))
    starts = F.col("_holds") & ~F.coalesce(F.lag("_holds").over(order), F.lit(False))
    numbered = marked.withColumn("_starts", starts.cast("int")).withColumns({
        "run": F.sum("_starts").over(order), "next_at": F.lead(order_by).over(order)})
    return numbered.filter("_holds").drop("_holds", "_starts")
