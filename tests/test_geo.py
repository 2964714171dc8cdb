"""Geodesic distances and radius joins against brute force over every pair."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landlens.functions.geo import chord_distance, distance_m, ecef, vincenty_inverse
from landlens.operators import distance as D
from landlens.operators.records import preprocess_sales
from landlens.operators.skew import spread_dense_keys
from landlens.sources.tables import schema_of

POINT_SCHEMA = "id long, latitude double, longitude double"


def _points(spark, rows):
    return spark.createDataFrame(rows, POINT_SCHEMA)


def test_vincenty_known_distances():
    lat1 = np.array([1.3, 1.3, 1.3])
    lon1 = np.array([103.8, 103.8, 103.8])
    lat2 = np.array([1.32, 1.3, 1.3])
    lon2 = np.array([103.8, 103.81, 103.8])
    got = vincenty_inverse(lat1, lon1, lat2, lon2)
    assert round(got[0], 2) == 2211.50
    assert round(got[1], 2) == 1112.91
    assert got[2] == 0.0
    # One degree of latitude at the equator, a textbook value for WGS-84.
    assert abs(vincenty_inverse(np.array([0.0]), np.array([0.0]), np.array([1.0]), np.array([0.0]))[0]
               - 110574.389) < 0.01


def test_distance_column_is_symmetric_and_null_for_invalid(spark):
    rows = [(1, 1.3, 103.8, 1.32, 103.8), (2, 1.32, 103.8, 1.3, 103.8), (3, None, 103.8, 1.3, 103.8),
            (4, float("nan"), 103.8, 1.3, 103.8), (5, 91.0, 0.0, 1.0, 0.0), (6, 1.3, float("inf"), 1.3, 1.0),
            (7, -33.9, 151.2, 51.5, -0.13)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, d double")
    got = {r["id"]: r["m"] for r in df.select("id", distance_m("a", "b", "c", "d").alias("m")).collect()}
    assert got[1] == got[2] == 2211.5
    assert got[3] is None and got[4] is None and got[5] is None and got[6] is None
    # Sydney to London, roughly 16,990 km on the ellipsoid.
    assert 16_980_000 < got[7] < 17_000_000


def test_chord_distance_agrees_with_vincenty_below_20_km(spark):
    rng = np.random.default_rng(7)
    lat1 = rng.uniform(-89, 89, 400)
    lon1 = rng.uniform(-180, 180, 400)
    bearing = rng.uniform(0, 2 * math.pi, 400)
    step = rng.uniform(0, 0.15, 400)
    lat2 = np.clip(lat1 + step * np.cos(bearing), -90, 90)
    lon2 = lon1 + step * np.sin(bearing)
    rows = [(i, float(a), float(b), float(c), float(d)) for i, (a, b, c, d) in enumerate(zip(lat1, lon1, lat2, lon2))]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, d double")
    x1, y1, z1 = ecef("a", "b")
    x2, y2, z2 = ecef("c", "d")
    got = df.select("id", chord_distance(x1, y1, z1, x2, y2, z2).alias("m")).orderBy("id").toPandas()["m"]
    want = vincenty_inverse(lat1, lon1, lat2, lon2)
    close = want < 20_000
    assert np.max(np.abs(got.to_numpy()[close] - want[close])) < 1e-3


def _brute_pairs(a_rows, b_rows, limit):
    def valid(lat, lon):
        return (lat is not None and lon is not None and math.isfinite(lat) and math.isfinite(lon)
                and -90 <= lat <= 90)
    a_ok = [r for r in a_rows if valid(r[1], r[2])]
    b_ok = [r for r in b_rows if valid(r[1], r[2])]
    out = {}
    if not a_ok or not b_ok:
        return out
    la = np.array([[r[1], r[2]] for r in a_ok])
    lb = np.array([[r[1], r[2]] for r in b_ok])
    for i, ra in enumerate(a_ok):
        d = vincenty_inverse(np.full(len(b_ok), la[i, 0]), np.full(len(b_ok), la[i, 1]), lb[:, 0], lb[:, 1])
        for j, rb in enumerate(b_ok):
            out[(ra[0], rb[0])] = round(float(d[j]), 2)
    return out


def _check_join(spark, a_rows, b_rows, limit):
    got = {(r["poi_a"], r["poi_b"]): r["distance_m"] for r in
           D.distance_pairs(_points(spark, a_rows), _points(spark, b_rows), "id", "id", limit).collect()}
    every = _brute_pairs(a_rows, b_rows, limit)
    want = {k: v for k, v in every.items() if 0 < v <= limit}
    for key, value in got.items():
        assert key in every and abs(every[key] - value) <= 0.01, key
    for key in set(want) ^ set(got):
        # Only pairs on a rounding edge may go either way.
        d = every[key]
        assert abs(d) <= 0.01 or abs(d - limit) <= 0.01, (key, d)


def _cluster(center_lat, center_lon, offsets, start):
    rows = []
    for i, (dlat, dlon) in enumerate(offsets):
        lat = max(-90.0, min(90.0, center_lat + dlat))
        lon = center_lon + dlon
        lon = ((lon + 180.0) % 360.0) - 180.0
        rows.append((start + i, lat, lon))
    return rows


OFFSETS = st.lists(st.tuples(st.floats(-0.02, 0.02), st.floats(-0.05, 0.05)), min_size=1, max_size=25)
CENTERS = st.sampled_from([(1.3, 103.8), (89.99, 0.0), (-89.995, 45.0), (0.0, 179.999), (45.0, -179.995),
                           (60.0, 10.0)])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(center=CENTERS, a=OFFSETS, b=OFFSETS, limit=st.sampled_from([300.0, 1000.0, 3000.0]))
def test_radius_join_equals_brute_force(spark, center, a, b, limit):
    a_rows = _cluster(*center, a, 0)
    b_rows = _cluster(*center, b, 1000)
    _check_join(spark, a_rows, b_rows, limit)


def test_radius_join_odd_points(spark):
    # Coincident points, null, NaN and out-of-range coordinates, duplicated positions.
    a_rows = [(1, 1.3, 103.8), (2, None, 103.8), (3, float("nan"), 103.8), (4, 95.0, 103.8),
              (5, 1.3, 103.8001), (6, 1.3, float("inf"))]
    b_rows = [(10, 1.3, 103.8), (11, 1.3, 103.8), (12, 1.301, 103.8), (13, None, None), (14, -1.3, 103.8)]
    _check_join(spark, a_rows, b_rows, 1000.0)
    got = D.distance_pairs(_points(spark, a_rows), _points(spark, b_rows), "id", "id", 1000.0)
    assert {(r[0], r[1]) for r in got.collect()} == {(1, 12), (5, 10), (5, 11), (5, 12)}


def test_radius_join_over_20_km_uses_ellipsoidal_distance(spark):
    a_rows = [(1, 1.3, 103.8), (2, 1.5, 104.0)]
    b_rows = [(10, 1.6, 103.9), (11, 1.35, 103.85), (12, 3.0, 105.0)]
    _check_join(spark, a_rows, b_rows, 50_000.0)


def test_salted_hot_cells_give_the_same_pairs(spark):
    rng = np.random.default_rng(3)
    a_rows = [(i, 1.3 + float(x), 103.8 + float(y)) for i, (x, y) in enumerate(rng.uniform(-0.01, 0.01, (40, 2)))]
    b_rows = [(100 + i, 1.3 + float(x), 103.8 + float(y)) for i, (x, y) in enumerate(rng.uniform(-0.01, 0.01, (60, 2)))]
    a, b = _points(spark, a_rows), _points(spark, b_rows)
    plain = D.distance_pairs(a, b, "id", "id", 500.0, pairs_per_task=10**12)
    salted = D.distance_pairs(a, b, "id", "id", 500.0, pairs_per_task=5)
    assert sorted(plain.collect()) == sorted(salted.collect())


def test_first_match_and_nearest(spark):
    a_rows = [(1, 1.3, 103.8), (2, 10.0, 10.0)]
    b_rows = [(30, 1.3005, 103.8), (20, 1.305, 103.8), (10, 1.31, 103.8), (40, 1.5, 103.8)]
    a, b = _points(spark, a_rows), _points(spark, b_rows)
    first = D.distance_join_first(a, b, "id", "id", 5000.0).collect()
    assert [(r["poi_a"], r["poi_b"]) for r in first] == [(1, 10)]
    pairs = D.distance_pairs(a, b, "id", "id", 5000.0)
    nearest = D.nearest_distance(pairs).collect()
    assert len(nearest) == 1 and nearest[0]["poi_a"] == 1
    assert abs(nearest[0]["distance_m"] - 55.29) < 0.05


def _scattered(n, start, seed, spread=0.05):
    own = np.random.default_rng(seed)
    return [(start + int(i), 1.3 + float(x), 103.8 + float(y))
            for i, (x, y) in zip(own.permutation(n), own.uniform(-spread, spread, (n, 2)))]


def test_first_match_by_brute_force(spark):
    a_rows = _scattered(150, 0, 1, 0.09) + [(900, 1.3, 103.8), (901, 1.3, 103.8), (902, None, 103.8), (903, 60.0, 10.0)]
    b_rows = _scattered(600, 5000, 2) + [(4000, 1.3, 103.8), (4001, 1.3, 103.8), (4002, float("nan"), 1.0)]
    a, b = _points(spark, a_rows), _points(spark, b_rows)
    every = _brute_pairs(a_rows, b_rows, 3000.0)
    for limit in (120.0, 1000.0, 3000.0):
        for pairs_per_task in (D.PAIRS_PER_TASK, 200):
            got = {r["poi_a"]: (r["poi_b"], r["distance_m"]) for r in D.distance_join_first(
                a, b, "id", "id", limit, pairs_per_task=pairs_per_task).collect()}
            want = {}
            for (i, j), d in every.items():
                if 0 < d <= limit and j < want.get(i, (10**9,))[0]:
                    want[i] = (j, d)
            assert got.keys() == want.keys()
            assert all(got[i][0] == want[i][0] and abs(got[i][1] - want[i][1]) <= 0.01 for i in want)
    ordered = b.selectExpr("id", "latitude", "longitude", "-id AS back", "concat('n', id) AS name")
    got = {r["poi_a"]: (r["poi_b"], r["name"]) for r in D.distance_join_first(
        a, ordered, "id", "id", 1000.0, order_col="back", ref_carry=["name"]).collect()}
    last = {}
    for (i, j), d in every.items():
        if 0 < d <= 1000.0:
            last[i] = max(j, last.get(i, 0))
    assert got == {i: (j, f"n{j}") for i, j in last.items()}


def test_first_match_opens_few_cubes_however_dense_the_references(spark):
    a = D._points(_points(spark, _scattered(100, 0, 3, 0.02)), "id", "latitude", "longitude", [], "a")
    opened = []
    for n in (2_000, 40_000):
        b = D._points(_points(spark, _scattered(n, 0, 4)), "id", "latitude", "longitude", [], "b")
        side = 3000.01 / D.CUBES_PER_RADIUS
        b = b.select("b_x", "b_y", "b_z", F.col("b_id").alias("rank"),
                     *[F.floor(F.col(f"b_{x}") / side).cast("int").alias(f"f{x}") for x in "xyz"])
        met = D._first_candidates(a, b, 3000.0, False, D.PAIRS_PER_TASK).join(b, ["fx", "fy", "fz"]).count()
        opened.append(met / n)
    # Within reach lies a quarter of all references; of these, next to none are compared.
    assert opened[1] <= 2 * opened[0] + 0.2 and opened[1] < 0.02 * 100


def test_no_task_meets_too_many_pairs_whichever_side_is_dense(spark):
    for na, nb, limit in ((1000, 2, 500), (2, 1000, 500), (900, 900, 20_000)):
        a = spark.range(na).selectExpr("1 AS k", "id AS a_id")
        b = spark.range(nb).selectExpr("1 AS k", "id AS b_id")
        left, right, keys = spread_dense_keys(a, b, ["k"], "a_id", "b_id", limit)
        pairs = left.join(right, keys)
        assert pairs.select("a_id", "b_id").distinct().count() == pairs.count() == na * nb
        assert pairs.groupBy(*keys).count().agg(F.max("count")).first()[0] <= limit


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_radius_join_plan_has_no_pair_enumeration(spark):
    a = _points(spark, [(1, 1.3, 103.8)])
    b = _points(spark, [(2, 1.31, 103.8)])
    plan = _plan(D.distance_pairs(a, b, "id", "id", 3000.0))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_sale_preparation_has_no_shuffle(spark):
    schema = schema_of("land_sale")
    sales = spark.createDataFrame([], schema)
    master = schema_of("land_sale")
    plan = _plan(preprocess_sales(sales, master))
    assert "Exchange" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_distance_to_point_only_python_stage_is_vectorised(spark):
    df = _points(spark, [(1, 1.3, 103.8)])
    plan = _plan(df.select(distance_m("latitude", "longitude", F.lit(1.29), F.lit(103.85))))
    assert "BatchEvalPython" not in plan
