"""Radius joins between point tables and the reductions built on them.

The join never compares every master point with every reference point. Both sides are
mapped to Earth-centred coordinates and bucketed into cubes whose side is twice the
search radius. Each reference point lies in exactly one cube; each master point is
listed under the (at most eight) cubes its radius box touches. Because a chord is never
longer than the surface distance, every in-range pair meets in exactly one cube, so an
equi-join on the cube key followed by the exact distance filter returns each pair once.

Cubes in which more than ``pairs_per_task`` pairs of points meet are split into groups of points
on both sides, so a dense cube is spread over several tasks instead of landing in one, whichever
side is dense.

The first match in reference order needs far fewer pairs. References are reduced to the first one
of each small cube. If a small cube lies wholly within the radius, so does its first reference; of
the cubes at the edge, only those are opened that have an earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landlens.functions.geo import (CHORD_MAX_M, chord_distance, chord_to_arc, ecef,
                                    geodesic_distance, valid_point)
from landlens.operators.skew import spread_dense_keys

PAIRS_PER_TASK = 5_000_000
#: Small cubes along the search radius when only the first match is wanted.
CUBES_PER_RADIUS = 8


def _points(df: DataFrame, id_col: str, lat: str, lon: str, carry: list[str], prefix: str) -> DataFrame:
    x, y, z = ecef(lat, lon)
    return (df.where(valid_point(lat, lon))
              .select(F.col(id_col).alias(f"{prefix}_id"),
                      F.col(lat).alias(f"{prefix}_lat"), F.col(lon).alias(f"{prefix}_lon"),
                      x.alias(f"{prefix}_x"), y.alias(f"{prefix}_y"), z.alias(f"{prefix}_z"),
                      *[F.col(c) for c in carry]))


def _cell(c: Column, size: float) -> Column:
    return F.floor(c / F.lit(size)).cast("int")


def _axis_cells(c: Column, size: float, r: float) -> Column:
    return F.array_distinct(F.array(_cell(c - F.lit(r), size), _cell(c + F.lit(r), size)))


def distance_pairs(master: DataFrame, ref: DataFrame, master_id: str, ref_id: str,
                   limit_m: float, master_carry: list[str] | None = None,
                   ref_carry: list[str] | None = None, include_zero: bool = False,
                   lat: str = "latitude", lon: str = "longitude",
                   pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """All (master, reference) pairs within ``limit_m`` metres, with their distance.

    Returns ``poi_a`` (master id), ``poi_b`` (reference id), ``distance_m`` (geodesic
    metres rounded to two decimals) and any carried columns. A pair is kept when
    ``0 < distance_m <= limit_m`` (``0 <=`` with ``include_zero``). Invalid points
    never match. Ids should be unique on each side.
    """
    if limit_m <= 0:
        raise ValueError("limit_m must be positive")
    master_carry = list(master_carry or [])
    ref_carry = list(ref_carry or [])
    # Rounding to centimetres happens before the comparison, so search a little wider.
    r = float(limit_m) + 0.01
    size = 2 * r

    a = _points(master, master_id, lat, lon, master_carry, "a")
    b = _points(ref, ref_id, lat, lon, ref_carry, "b")
    b = b.select("*", _cell(F.col("b_x"), size).alias("cx"), _cell(F.col("b_y"), size).alias("cy"),
                 _cell(F.col("b_z"), size).alias("cz"))
    a = (a.withColumn("cx", F.explode(_axis_cells(F.col("a_x"), size, r)))
          .withColumn("cy", F.explode(_axis_cells(F.col("a_y"), size, r)))
          .withColumn("cz", F.explode(_axis_cells(F.col("a_z"), size, r))))
    keys = ["cx", "cy", "cz"]

    a, b, keys = spread_dense_keys(a, b, keys, "a_id", "b_id", pairs_per_task)
    # The join's output can be far larger than its inputs, so the master side is spread
    # over a fixed number of partitions by cube, which adaptive execution does not merge
    # into a few tasks the way it does for small inputs.
    a = a.repartition(int(master.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
    pairs = a.join(b, keys, "inner")
    if limit_m <= CHORD_MAX_M:
        dist = chord_distance("a_x", "a_y", "a_z", "b_x", "b_y", "b_z")
    else:
        dist = geodesic_distance("a_lat", "a_lon", "b_lat", "b_lon")
    pairs = pairs.select(F.col("a_id").alias("poi_a"), F.col("b_id").alias("poi_b"),
                         F.round(dist, 2).alias("distance_m"), *master_carry, *ref_carry)
    low = F.col("distance_m") >= 0 if include_zero else F.col("distance_m") > 0
    return pairs.where(low & (F.col("distance_m") <= F.lit(float(limit_m))))


def _corner_distances(cube: list[str], side: float) -> tuple[Column, Column]:
    """Squared distances from a point to the nearest and to the farthest place of a cube."""
    near, far = F.lit(0.0), F.lit(0.0)
    for axis, c in zip("xyz", cube):
        below, above = F.col(f"a_{axis}") - F.col(c) * side, (F.col(c) + 1) * side - F.col(f"a_{axis}")
        out = F.greatest(-below, -above, F.lit(0.0))
        reach = F.greatest(F.abs(below), F.abs(above))
        near, far = near + out * out, far + reach * reach
    return near, far


def _first_candidates(a: DataFrame, b: DataFrame, limit_m: float, include_zero: bool,
                      pairs_per_task: int) -> DataFrame:
    """Each point of ``a`` with ``sure``, the first reference of the small cubes within its reach, and
    one row per cube at the edge whose first reference is an earlier one."""
    r = float(limit_m) + 0.01
    side, fine, cell = r / CUBES_PER_RADIUS, ["fx", "fy", "fz"], ["cx", "cy", "cz"]
    cubes = b.groupBy(*fine).agg(F.min("rank").alias("rank")).select(
        "*", *[F.floor(F.col(f) / (2 * CUBES_PER_RADIUS)).cast("int").alias(c) for f, c in zip(fine, cell)])
    for axis, c in zip("xyz", cell):
        a = a.withColumn(c, F.explode(_axis_cells(F.col(f"a_{axis}"), 2 * r, r)))
    cubes = cubes.withColumn("cube", F.xxhash64(*fine))
    a, cubes, keys = spread_dense_keys(a, cubes, cell, "a_id", "cube", pairs_per_task)
    a = a.repartition(int(a.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
    near, far = _corner_distances(fine, side)
    # A point's own cube may hold nothing but points at distance 0, which don't count.
    within = (chord_to_arc(F.sqrt(far)) <= limit_m) & (F.lit(include_zero) | (near > 0.01 ** 2))
    met = a.join(cubes, keys).withColumn("within", within).where(F.col("within") | (near <= r * r))
    edge = F.when(~F.col("within"), F.struct(*fine, "rank"))
    found = met.groupBy("a_id", "a_x", "a_y", "a_z").agg(
        F.min(F.when(F.col("within"), F.col("rank"))).alias("sure"), F.collect_list(edge).alias("edges"))
    earlier = F.filter("edges", lambda e: F.col("sure").isNull() | (e["rank"] < F.col("sure")))
    return found.select("a_id", "a_x", "a_y", "a_z", "sure", F.explode_outer(earlier).alias("edge")).select(
        "*", *[F.col(f"edge.{f}").alias(f) for f in fine]).drop("edge")


def distance_join_first(master: DataFrame, ref: DataFrame, master_id: str, ref_id: str,
                        limit_m: float, order_col: str | None = None,
                        ref_carry: list[str] | None = None, include_zero: bool = False,
                        lat: str = "latitude", lon: str = "longitude",
                        pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """For each master point, the first in-range reference point in reference order.

    The order is ``order_col`` of the reference table (NULL first), or its id when not given. This
    is not necessarily the nearest point. One row per master point that has any reference point in
    range: ``poi_a``, ``poi_b``, ``distance_m`` and the carried columns. Ids should be unique on
    each side.
    """
    if not 0 < limit_m <= CHORD_MAX_M:
        raise ValueError(f"limit_m must be positive and at most {CHORD_MAX_M:.0f}")
    carried = list(ref_carry or [])
    order = [c for c in (order_col,) if c not in (None, ref_id)]
    a, b = _points(master, master_id, lat, lon, [], "a"), _points(ref, ref_id, lat, lon, order, "b")
    side = (float(limit_m) + 0.01) / CUBES_PER_RADIUS
    # References at one place are as good as the first of them.
    b = b.groupBy("b_x", "b_y", "b_z").agg(F.min(F.struct(*order, "b_id") if order else F.col("b_id")).alias("rank"))
    b = b.select("*", *[_cell(F.col(f"b_{axis}"), side).alias(f"f{axis}") for axis in "xyz"])
    open_ = _first_candidates(a, b, limit_m, include_zero, pairs_per_task)
    distance = F.round(chord_distance("a_x", "a_y", "a_z", "b_x", "b_y", "b_z"), 2)
    low = distance >= 0 if include_zero else distance > 0
    met = open_.join(b, ["fx", "fy", "fz"], "left").select(
        "a_id", "a_x", "a_y", "a_z", "sure", F.when(low & (distance <= limit_m), F.col("rank")).alias("rank"))
    first = met.groupBy("a_id", "a_x", "a_y", "a_z").agg(F.least(F.min("sure"), F.min("rank")).alias("rank"))
    first = first.where("rank is not null").withColumn("poi_b", F.col("rank.b_id") if order else F.col("rank"))
    found = _points(ref, ref_id, lat, lon, carried, "b").withColumnRenamed("b_id", "poi_b")
    return first.join(found, "poi_b").select(F.col("a_id").alias("poi_a"), "poi_b", distance.alias("distance_m"), *carried)


def nearest_distance(pairs: DataFrame, rename: str | None = None) -> DataFrame:
    """Smallest value of the last column per value of the first column of a pair table.

    The neighbour's id is not returned. The result column keeps the input's name unless
    ``rename`` is given.
    """
    first, last = pairs.columns[0], pairs.columns[-1]
    return pairs.groupBy(first).agg(F.min(last).alias(rename or last))


def nearest_partner(pairs: DataFrame) -> DataFrame:
    """The nearest partner of each first-side id of a pair table, ties to the smaller id.

    ``poi_a``, ``poi_b`` and ``distance_m`` of the closest pair. Pairs are reduced before the
    shuffle, in hash tables: per distance to the smallest partner, then to the least distance.
    """
    least = pairs.groupBy("poi_a", "distance_m").agg(F.min("poi_b").alias("poi_b"))
    return least.groupBy("poi_a").agg(F.min_by("poi_b", "distance_m").alias("poi_b"),
                                      F.min("distance_m").alias("distance_m"))


def nearest_with_count(pairs: DataFrame, group_cols: list[str], distance_name: str = "distance_m",
                       count_name: str = "n_in_range") -> DataFrame:
    """Nearest distance and number of in-range partners per group of a pair table."""
    return pairs.groupBy(*group_cols).agg(F.min("distance_m").alias(distance_name),
                                          F.count(F.lit(1)).alias(count_name))


def region_zone(sites: DataFrame, addresses: DataFrame, site_id: str, limit_m: float = 3000.0,
                first_only: bool = False, address_id: str = "address_dwid") -> DataFrame:
    """Region and zone of each site from the addresses within ``limit_m``.

    With ``first_only`` one row per site comes from the in-range address with the
    smallest id; otherwise every in-range address gives a row. Sites without an
    address in range are absent. Region and zone are passed through unchanged.
    """
    if first_only:
        out = distance_join_first(sites, addresses, site_id, address_id, limit_m,
                                  ref_carry=["region", "zone"])
    else:
        out = distance_pairs(sites, addresses, site_id, address_id, limit_m, ref_carry=["region", "zone"])
    return out.select(F.col("poi_a").alias(site_id), F.col("poi_b").alias(address_id), "region", "zone")
