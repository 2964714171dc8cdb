"""Tender matches, market figures, row numbers and the address reference, worked out anew in plain Python."""

from __future__ import annotations

import os
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute as B
from conftest import DATA_ROOT, SF
from landlens.functions.geo import vincenty_inverse
from landlens.functions.text import remove_brackets, slug_id
from landlens.operators.matching import name_key, nearest_launch
from landlens.operators.numbering import group_medians, number_rows
from landlens.plans import features, places, sales, tenders

FOLDERS = [SF, os.path.join(DATA_ROOT, "odd")]


def test_numbers_and_medians_of_a_group_spread_over_tasks(spark):
    own = np.random.default_rng(2)
    rows = [(None if i % 7 == 0 else "hot" if i % 3 else f"k{i % 5}", float(own.integers(0, 40)), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v double, i long")
    got = number_rows(df, ["k"], ["v", "i"])
    groups = {}
    for k, v, i in rows:
        groups.setdefault(k, []).append((v, i))
    want = {i: n for own in groups.values() for n, (_, i) in enumerate(sorted(own))}
    assert {r["i"]: r["number"] for r in got.collect()} == want
    assert {r["k"]: r["v"] for r in group_medians(df, ["k"], "v", "i").collect()} == {
        k: statistics.median(v for v, _ in own) for k, own in groups.items()}
    assert number_rows(df.limit(0), ["k"], ["v"]).count() == 0


def test_nearest_launch_by_brute_force(spark):
    own = np.random.default_rng(3)
    # Made-up names; some parcels and sales lack a date or a name.
    day = lambda: None if own.random() < 0.1 else int(own.integers(0, 60))
    name = lambda: own.choice(["Hot Road (Parcel A)", "HOT  road", "Hill View", "Ōta Way", "(x)", "Sea Link"])
    parcels = [(i, str(name()), day()) for i in range(200)] + [(900, None, 3)]
    sold = [(i, str(name()), day()) for i in range(1000, 1150) if i % 3] + [(2000, None, 3), (2001, "Lake", None), (2002, "Lake", None)]
    parcels.append((901, "lake", 5))
    frame = lambda rows, key: spark.createDataFrame(rows, f"{key} long, name string, launched int").select(
        key, "launched", name_key("name").alias("name_key"))
    got = {r["i"]: (r["row_id"], r["launch_gap_days"], r["candidates"])
           for r in nearest_launch(frame(parcels, "i"), frame(sold, "row_id")).collect()}
    fold = lambda n: "".join(c for c in (n or "").split("(")[0].lower() if c.isalnum())
    for i, n, launched in parcels:
        found = [(s, d) for s, m, d in sold if fold(n) and fold(m) == fold(n)]
        gap = lambda d: None if d is None or launched is None else d - launched
        best = min(found, key=lambda x: (gap(x[1]) is None, abs(gap(x[1]) or 0), x[0]), default=(None, None))
        assert got[i] == (best[0], gap(best[1]) if found else None, len(found)), (i, n, launched)


def test_sales_without_a_parcel_are_not_joined(spark):
    frame = lambda rows, key: spark.createDataFrame(rows, f"name_key string, launched int, {key} long")
    # Made-up names: a repeated parcel, ones without a date or a name, and a sale without an id.
    parcels = frame([("a", 5, 1), ("a", 5, 2), ("a", None, 3), (None, 5, 4), ("b", 5, 5), ("c", 5, 6), ("d", 5, 7)], "i")
    sold = frame([("a", 9, 11), ("a", 1, 12), ("a", None, 10), ("b", None, 13), (None, 5, 14), ("c", 5, None), ("e", 5, 15)], "row_id")
    found = nearest_launch(parcels, sold)
    assert {r["i"]: (r["row_id"], r["launch_gap_days"], r["candidates"]) for r in found.collect()} == {
        1: (11, 4, 3), 2: (11, 4, 3), 3: (10, None, 3), 4: (None, None, 0), 5: (13, None, 1), 6: (None, None, 1), 7: (None, None, 0)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Join " in line for line in plan.splitlines()) == 1  # names sold but not tendered stay out of it


def test_sale_match_reads_only_what_ranks_the_versions(spark, tmp_path):
    # Made-up versions of one sale that differ in dates and price only; the later dates rank higher.
    versions = spark.range(6).selectExpr(
        "1L row_id", "'Sea Link' land_parcel_name", "1.3D latitude", "if(id = 0, null, 103.8D) longitude",
        "if(id < 3, null, '01/02/2020') date_award", "int(20200101 + id % 5) launch_date_index", "100D - id successful_price",
        "'a.csv' source_file", "timestamp_ntz'2020-03-01' ingested_at")
    versions.union(versions).write.parquet(str(tmp_path / "land_sale.parquet"))
    spark.sql("SELECT 7L doc_id, 1 page_no, 'LAND PARCEL AT SEA LINK \\nDATE OF LAUNCH : 1 January 2020 DATE' text, "
              "timestamp_ntz'2020-03-01' extracted_at").write.parquet(str(tmp_path / "tender_page.parquet"))
    found = tenders.tender_sale_match(spark, str(tmp_path))
    assert [tuple(r) for r in found.collect()] == [(7, 1, "Sea Link", 1, 4.0, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "launch_date_index" in plan and "successful_price" not in plan


@pytest.mark.parametrize("folder", FOLDERS)
def test_parcels_of_tenders_have_one_row_each(spark, folder):
    parcels = tenders.page_summary(spark, folder).where("parcel_name is not null").select("doc_id", "page_no", "parcel_name")
    got = tenders.tender_sale_match(spark, folder)
    assert sorted(got.select("doc_id", "page_no", "land_parcel_name").collect()) == sorted(parcels.collect())
    slug = lambda c: slug_id(remove_brackets(c, remove_content=True))
    counts = sales.latest_sales(spark, folder).groupBy(slug("land_parcel_name").alias("s")).count().where("s is not null").toPandas()
    counts = dict(zip(counts["s"], counts["count"]))
    for r in got.withColumn("s", slug("land_parcel_name")).collect():
        assert r["candidates"] == counts.get(r["s"], 0) and (r["row_id"] is None) == (r["candidates"] == 0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_market_report(spark, folder):
    rows = features.sale_feature_table(spark, folder).toPandas().set_index("row_id")
    awards = {r["row_id"]: r["date_award"] for r in sales.latest_sales(spark, folder).select("row_id", "date_award").collect()}
    groups: dict[tuple, list] = {}
    for row_id, r in rows.iterrows():
        award = B.date_inferred(awards[row_id])
        if award and r["successful_price"] > 0 and r["gfa_sqm"] > 0 and np.isfinite(r["successful_price"] + r["gfa_sqm"]):
            region = (r["region"] or "").strip().lower() or None
            groups.setdefault((region, r["land_use_group"], award.year), []).append((r["gfa_sqm"], r["successful_price"] / r["gfa_sqm"]))
    got = {(r[0], r[1], r[2]): tuple(r)[3:] for r in features.sale_market_report(spark, folder).collect()}
    assert got.keys() == groups.keys() and len(got) > 10
    for key, own in groups.items():
        median = statistics.median(p for _, p in own)
        years = [k for k in groups if k[:2] == key[:2] and k[2] < key[2]]
        change = median / statistics.median(p for _, p in groups[max(years)]) - 1 if years else None
        assert got[key][0] == len(own) and got[key][1:3] == pytest.approx((sum(g for g, _ in own), median))
        assert got[key][3] == (None if change is None else pytest.approx(change))


@pytest.mark.parametrize("folder", FOLDERS)
def test_address_reference(spark, folder):
    raw = pd.read_parquet(f"{folder}/address_point.parquet").set_index("address_dwid").astype({"zone": object, "region": object})
    got = places.address_reference_load(spark, folder).toPandas().set_index("address_dwid")
    assert len(got) == len(raw) and got["address_text"].sort_index().equals(raw["address_text"].sort_index().astype(got["address_text"].dtype))
    where = raw[["latitude", "longitude"]].to_numpy(float)
    for name in ("zone", "region"):
        own = {i: v.strip() for i, v in raw[name].items() if isinstance(v, str) and v.strip()}
        counts: dict[str, dict[str, int]] = {}
        for v in own.values():
            spelled = counts.setdefault(v.lower(), {})
            spelled[v] = spelled.get(v, 0) + 1
        usual = {k: min(c, key=lambda v: (-c[v], v)) for k, c in counts.items()}
        known = np.array([i in own for i in raw.index])
        for at, i in enumerate(raw.index):
            value, filled = got.loc[i, name], got.loc[i, f"{name}_filled"]
            if i in own:
                assert value == usual[own[i].lower()] and not filled
                continue
            d = vincenty_inverse(np.full(len(raw), where[at, 0]), np.full(len(raw), where[at, 1]), *where.T)
            d = np.where(known & (np.abs(where[:, 0]) <= 90), d, np.nan)
            if not np.isfinite(d).any() or np.nanmin(d) > 3000.01:
                assert not filled and not isinstance(value, str)
            elif np.nanmin(d) < 2999.99:
                near = {usual[own[raw.index[j]].lower()] for j in np.flatnonzero(d <= np.nanmin(d) + 0.011)}
                assert filled and value in near


def test_tasks_that_number_rows_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr("landlens.operators.numbering.ROWS_PER_TASK", 10)
    rows = spark.range(400).selectExpr("if(id < 300, 1, id % 7) k", "id v")
    numbered = number_rows(rows, ["k"], ["v"], greatest={"most": F.col("v") * 2})
    assert len(numbered.inputFiles()) > 20
    got = [tuple(r) for r in numbered.orderBy("k", "v").collect()]
    held = {}
    for k, v in sorted((1 if i < 300 else i % 7, i) for i in range(400)):
        held.setdefault(k, []).append(v)
    assert got == [(k, v, i, max(own) * 2) for k, own in sorted(held.items()) for i, v in enumerate(own)]
