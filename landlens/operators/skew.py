"""Joins whose keys may be shared by very many rows on both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Dense keys up to which their table is broadcast (about 40 bytes each).
BROADCAST_KEYS = 100_000


def spread_dense_keys(a: DataFrame, b: DataFrame, keys: list[str], a_id: str, b_id: str,
                      pairs_per_task: int) -> tuple[DataFrame, DataFrame, list[str]]:
    """Prepare ``a`` and ``b`` for a join on ``keys`` in which no task meets too many pairs.

    The rows of a key on which more than ``pairs_per_task`` pairs meet are dealt into groups by
    a hash of their ids, on either side that has many, and each group of one side is repeated for
    each group of the other. Groups are half as large as they may be, since hashes don't deal
    evenly. Returns both sides and the columns to join them on. The join gives the same pairs as
    one on ``keys``.
    """
    na, nb, half = F.col("na"), F.col("nb"), pairs_per_task / 2
    # Groups of as many rows on both sides, or larger ones if the other side is small.
    dense = (a.groupBy(*keys).agg(F.count(F.lit(1)).alias("na"))
              .join(b.groupBy(*keys).agg(F.count(F.lit(1)).alias("nb")), keys)
              .where(na * nb > pairs_per_task)
              .select(*keys, F.ceil(na / F.greatest(F.lit(half ** 0.5), half / nb)).cast("int").alias("groups_a"),
                      F.ceil(nb / F.greatest(F.lit(half ** 0.5), half / na)).cast("int").alias("groups_b")))
    found = dense.limit(BROADCAST_KEYS + 1).collect()
    if not found:
        return a, b, keys
    if len(found) <= BROADCAST_KEYS:
        dense = F.broadcast(a.sparkSession.createDataFrame(found, dense.schema))

    def dealt(side: DataFrame, row_id: str, own: str, other: str) -> DataFrame:
        groups, copies = F.coalesce(f"groups_{own}", F.lit(1)), F.coalesce(f"groups_{other}", F.lit(1))
        return (side.join(dense, keys, "left")
                    .withColumn(f"group_{own}", F.pmod(F.xxhash64(row_id), groups).cast("int"))
                    .withColumn(f"group_{other}", F.explode(F.sequence(F.lit(0), copies - 1)))
                    .drop("groups_a", "groups_b"))

    return dealt(a, a_id, "a", "b"), dealt(b, b_id, "b", "a"), [*keys, "group_a", "group_b"]
