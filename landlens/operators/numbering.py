"""Row numbers within groups of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landlens.session import fresh_path


#: Rows that one task sorts, about.
ROWS_PER_TASK = 500_000
#: Rows up to which a group is not worth dividing.
SMALL_GROUP = 10_000


def _tasks(spark: SparkSession, rows: int) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // ROWS_PER_TASK)


def deal_groups(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """``rows`` dealt to tasks by ``key``, and apart from them the rows of large groups, if there are any.

    A group is large if it has more rows than an average task, so there are fewer of them than tasks.
    Windows and aggregations within the other groups need no further shuffle.
    """
    total = rows.count()
    tasks = _tasks(rows.sparkSession, total)
    sizes = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    found = [r[key] for r in sizes.where(F.col("rows") > max(total // tasks, SMALL_GROUP)).collect()]
    large = F.coalesce(F.col(key).isin(found), F.lit(False))
    whole = rows.where(~large) if found else rows
    return whole.hint("rebalance", tasks, key), rows.where(large) if found else None


def number_rows(rows: DataFrame, group: list[str], order: list[str], name: str = "number",
                greatest: dict[str, Column] | None = None, whole: bool = False) -> DataFrame:
    """``rows`` with their place, from 0, among the rows of their group by ``order`` (NULLs first).

    All rows are dealt by ranges of group and order and written, so each task numbers a stretch of
    neighbouring rows, and a group with very many rows has many stretches. What is before a stretch
    is a running sum of the stretches' counts, which is joined without sorting the rows again. The
    number of tasks grows with the rows. ``order`` should tell most rows of a group apart.
    ``greatest`` names columns to add, each with the greatest value of an expression in the group.
    With ``whole``, each group is numbered by one task, which suits the groups of :func:`deal_groups`.
    """
    spark, greatest = rows.sparkSession, greatest or {}
    every = Window.partitionBy(*group)
    if whole:
        return rows.select("*", (F.row_number().over(every.orderBy(*order)) - 1).cast("long").alias(name),
                           *[F.max(c).over(every).alias(k) for k, c in greatest.items()])
    path = fresh_path(spark, "ranges")
    parts = _tasks(spark, rows.count())
    rows.repartitionByRange(parts, *group, *order).withColumn("__part", F.spark_partition_id()).write.parquet(path)
    laid = spark.read.parquet(path)
    counts = laid.groupBy(*group, "__part").agg(F.count(F.lit(1)).alias("__rows"),
                                                *[F.max(c).alias(k) for k, c in greatest.items()])
    earlier = every.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*[F.col(c).alias(f"__own_{c}") for c in group], F.col("__part").alias("__own_part"),
                           F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__start"),
                           *[F.max(k).over(every).alias(k) for k in greatest])
    within = F.row_number().over(Window.partitionBy(*group, "__part").orderBy(*order)) - 1
    numbered = laid.repartition(parts, *group, "__part").withColumn("__within", within)
    same = [numbered[c].eqNullSafe(starts[f"__own_{c}"]) for c in group] + [numbered["__part"] == starts["__own_part"]]
    return numbered.join(starts.hint("shuffle_hash"), reduce(lambda x, y: x & y, same)).select(
        *rows.columns, (F.col("__start") + F.col("__within")).alias(name), *greatest)


def group_medians(rows: DataFrame, group: list[str], value: str, row_id: str) -> DataFrame:
    """Exact median of ``value`` per group: the middle value, or the mean of the middle two."""
    numbered = number_rows(rows.select(*group, value, row_id).where(F.col(value).isNotNull()), group, [value, row_id])
    last = numbered.groupBy(*group).agg(F.max("number").alias("last")).select(
        *[F.col(c).alias(f"__own_{c}") for c in group], "last")
    same = reduce(lambda x, y: x & y, [numbered[c].eqNullSafe(last[f"__own_{c}"]) for c in group])
    middle = F.col("number").between(F.floor(F.col("last") / 2), F.ceil(F.col("last") / 2))
    return numbered.join(last, same).where(middle).groupBy(*group).agg(F.avg(value).alias(value))
