"""Tendered parcels and the sale records that they became."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landlens.functions.text import remove_brackets, slug_id
from landlens.operators.records import join_per_key


def name_key(name) -> Column:
    """What parcel names have in common that differ in case, spaces, marks or bracket groups only.

    NULL for names without any letter or digit.
    """
    plain = remove_brackets(name, remove_content=True)
    return F.when(plain.rlike(r"[\p{L}\p{N}]"), slug_id(plain))


def nearest_launch(parcels: DataFrame, sales: DataFrame) -> DataFrame:
    """``parcels(name_key, launched, ...)`` with the sale of the same name launched nearest to each.

    ``sales`` has ``name_key``, ``launched`` and ``row_id``; both dates are days. ``candidates`` counts
    the sales of the name. Sales or parcels without a date have no difference and come last; ties go
    to the smallest ``row_id``. No pairs are built: each name's days are put in order, and only the
    sales before and after a parcel's day are looked at, so a name may be as common as it likes. Only the
    names and days that parcels have are joined with them, not every name that was ever sold.
    """
    sold = sales.select("name_key", "launched", "row_id", F.lit(False).alias("asked"))
    asked = parcels.select("name_key", "launched", F.lit(None).cast("long"), F.lit(True))
    timeline = sold.union(asked).groupBy("name_key", "launched").agg(
        F.min("row_id").alias("row_id"), F.count_if(~F.col("asked")).alias("sales"), F.max("asked").alias("asked"))
    sale = F.when(F.col("row_id").isNotNull() & F.col("launched").isNotNull(), F.struct("launched", "row_id"))
    name = Window.partitionBy("name_key")
    around = [F.last(sale, ignorenulls=True).over(name.orderBy(day)) for day in (F.asc("launched"), F.desc("launched"))]
    near = timeline.select("name_key", "launched", "asked", *[x.alias(c) for x, c in zip(around, ("before", "after"))],
                           F.sum("sales").over(name).alias("candidates"), F.min("row_id").over(name).alias("any_id"))
    gap = lambda c: F.when(F.col(c).isNotNull() & F.col("launched").isNotNull(), F.struct(
        F.abs(F.col(f"{c}.launched") - F.col("launched")).alias("days"), F.col(f"{c}.row_id").alias("row_id"),
        (F.col(f"{c}.launched") - F.col("launched")).alias("gap")))
    best = near.where("asked and candidates > 0").select(
        F.xxhash64("name_key", "launched").alias("place"), "candidates", "any_id",
        F.array_min(F.array(gap("before"), gap("after"))).alias("best"))
    # Parcels without a name have no place and so no candidates. Filters instead would reach one of the
    # two uses of ``parcels`` only, and they would be worked out twice.
    place = F.when(F.col("name_key").isNotNull(), F.xxhash64("name_key", "launched"))
    placed = parcels.withColumn("place", place).withColumn("spread", F.monotonically_increasing_id())
    found = join_per_key(placed, best, "place", "spread", how="left")
    return found.select(*parcels.columns, F.coalesce("best.row_id", "any_id").alias("row_id"),
                        F.col("best.gap").cast("double").alias("launch_gap_days"),
                        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"))
