"""Changes between versions, shared ids, and reductions that must not sort their pairs."""

from __future__ import annotations

from datetime import datetime

from landlens.operators.distance import distance_join_first
from landlens.operators.records import id_conflicts, version_changes


def test_changes_within_a_day_and_across_days(spark):
    nan = float("nan")
    rows = [(1, datetime(2024, 1, 1, 10), "a", None, nan), (1, datetime(2024, 1, 1, 10), "a", None, nan),
            (1, datetime(2024, 1, 1, 10, 30), "b", "", nan), (1, datetime(2024, 1, 5, 10, 30), "c", "", None),
            (1, datetime(2024, 1, 6, 10, 30), "d", "", None), (2, datetime(2024, 1, 1), "a", "x", 1.0)]
    got = version_changes(spark.createDataFrame(
        rows, "row_id long, ingested_at timestamp_ntz, source_file string, name string, size double"))
    assert sorted((r["source_file"], r["changed"], r["hours"]) for r in got.collect()) == [
        ("b", ["name"], 0.5), ("c", ["size"], 96.0), ("d", [], 24.0)]


def test_shared_ids_are_counted_once_per_record(spark):
    rows = [(i, "common") for i in range(100)] + [(100, "own"), (101, None), (102, None)]
    got = id_conflicts(spark.createDataFrame(rows, "row_id long, sg_gls_id string")).collect()
    assert sorted(r["row_id"] for r in got) == list(range(100)) and {r["records"] for r in got} == {100}


def test_first_match_reduces_pairs_without_sorting_them(spark):
    points = spark.createDataFrame([(i, 1.3 + i / 1000, 103.8, f"zone {i}") for i in range(5)],
                                   "id long, latitude double, longitude double, zone string")
    first = distance_join_first(points, points, "id", "id", 1000.0, ref_carry=["zone"])
    assert {r["poi_a"]: (r["poi_b"], r["zone"]) for r in first.collect()} == {
        0: (1, "zone 1"), **{i: (0, "zone 0") for i in range(1, 5)}}
    assert "SortAggregate" not in first._jdf.queryExecution().executedPlan().toString()
