"""Rows at the edge of what the jobs must accept: long tables, other line ends, far points, NULLs."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from landlens.functions.dates import parse_time, reformat_date, time_diff
from landlens.functions.geo import geodesic_distance, vincenty_inverse
from landlens.operators import distance as D
from landlens.operators.geocode import geocode_lookup
from landlens.operators.quality import text_length_profile
from landlens.plans import tenders
from landlens.plans.places import address_csv_scan
from landlens.plans.sales import sale_records_load
from landlens.sinks.publish import gated_publish

SF_SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _value(spark, column):
    return spark.range(1).select(column.alias("v")).first()["v"]


def test_nearly_antipodal_points_have_a_distance(spark):
    # Published solutions for the WGS-84 ellipsoid.
    known = [((0, 0, 0.5, 179.5), 19936288.579), ((0, 0, 0.5, 179.7), 19944127.421),
             ((-30, 0, 29.9, 179.8), 19989832.828), ((0, 0, 0, 180), 20003931.459), ((90, 0, -90, 0), 20003931.459)]
    found = vincenty_inverse(*np.array([p for p, _ in known] + [(np.nan, 0, 1, 1)], float).T)
    np.testing.assert_allclose(found[:-1], [d for _, d in known], atol=0.001)
    assert np.isnan(found[-1])
    assert _value(spark, geodesic_distance(F.lit(0.0), F.lit(0.0), F.lit(0.5), F.lit(179.7))) \
        == pytest.approx(19944127.421, abs=0.001)


def test_dense_cube_is_split_without_changing_the_pairs(spark):
    points = spark.range(60).select("id", (1.3 + F.col("id") * 1e-5).alias("latitude"), F.lit(103.8).alias("longitude"))
    whole = D.distance_pairs(points, points, "id", "id", 500.0)
    split = D.distance_pairs(points, points, "id", "id", 500.0, pairs_per_task=100)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, whole.collect()))
    assert split.count() == 60 * 59


def test_geocoder_joins_only_retries_again(spark):
    requests = spark.createDataFrame([("in", "R"), ("out", "R"), ("out", None), ("none", "R")], "address string, region string")
    hits = spark.createDataFrame([("in", 1, 1.5, 104.0), ("out", 1, 50.0, 0.0), ("out,R", 1, 2.5, 105.0)],
                                 "query string, candidate_rank int, latitude double, longitude double")
    found = {(r["address"], r["region"]): (r["latitude"], r["source"]) for r in geocode_lookup(requests, hits).collect()}
    assert found == {("in", "R"): (1.5, "address"), ("out", "R"): (2.5, "address_region"),
                     ("out", None): (None, None), ("none", "R"): (None, None)}


def test_column_of_nulls_has_a_profile_row(spark):
    df = spark.createDataFrame([(1, "ab", None), (2, None, None)], "id long, a string, b string")
    rows = {r["column_name"]: r for r in text_length_profile(df, "id", ["a", "b"]).collect()}
    assert rows["a"]["low_ids"] == [1] and rows["b"]["length_low"] is None


def test_addresses_with_line_breaks_survive_the_csv(spark, tmp_dir):
    row = (7, "1 Road\nUnit 2%0A", "018", "z\r\none", "r", 1.3, 103.8)
    spark.createDataFrame([row], "address_dwid long, address_text string, postal_code string, zone string, "
                                 "region string, latitude double, longitude double") \
        .write.parquet(f"{tmp_dir}/in/address_point.parquet")
    assert [tuple(r) for r in address_csv_scan(spark, f"{tmp_dir}/in", f"{tmp_dir}/csv").collect()] \
        == [(7, "z\r\none", "r", 1.3, 103.8)]


def test_sale_load_needs_the_price(spark, tmp_dir):
    for name in ("land_sale", "master_column"):
        table = spark.read.parquet(f"{SF_SMALL}/{name}.parquet")
        table.drop("successful_price").write.parquet(f"{tmp_dir}/{name}.parquet")
    with pytest.raises(Exception, match="successful_price"):
        sale_records_load(spark, tmp_dir)


def test_no_extracted_tables(spark, tmp_dir):
    spark.read.parquet(f"{SF_SMALL}/tender_row.parquet").limit(0).write.parquet(f"{tmp_dir}/tender_row.parquet")
    for job in (tenders.tender_tables_ingest, tenders.tables_as_markup):
        assert job(spark, tmp_dir).dtypes == job(spark, SF_SMALL).dtypes
        assert job(spark, tmp_dir).count() == 0


def test_no_table_is_written_before_every_gate_is_known(spark):
    written = []

    def broken(df):
        raise RuntimeError("gate")

    with pytest.raises(RuntimeError):
        gated_publish(spark, [spark.range(1)] * 2, ["a", "b"], [True, broken], lambda df, name: written.append(name))
    assert written == []


def test_dates_keep_the_time_of_day(spark):
    stamp = "%Y-%m-%d %H:%M"
    assert _value(spark, time_diff(F.lit("2020-01-02 06:30"), F.lit("2020-01-01 00:00"), "h", stamp)) == 30.5
    assert _value(spark, reformat_date(F.lit("2020-01-02 06:30"), stamp, "%d %b %y %H:%M")) == "02 Jan 20 06:30"
    assert _value(spark, reformat_date(F.lit("3 Feb 99"), "%d %b %y")) == "03/02/1999"
    with pytest.raises(ValueError):
        reformat_date(F.lit("1"), "%q")


@pytest.mark.parametrize("fmt", ["%Y%m%d %H%M%S", "%Y%j%H%M%S%f", "%A, %d %B %Y %I:%M %p", "%d.%m.%y %H%M", "%a %j %Y %H:%M:%S.%f",
                                 "%d%m%Y", "%b%d,%Y at %Hh", "on %Y-%m-%d o'clock %H", "%H%M %% %Y-%m-%d"])
def test_date_formats_agree_with_python(spark, fmt):
    own = random.Random(1)
    times = [dt.datetime(2000, 1, 1) + dt.timedelta(microseconds=own.randrange(10**15)) for _ in range(60)]
    texts = [t.strftime(fmt) for t in times] + ["", "x", "20250108", "Wednesday", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select(F.date_format(parse_time("t", fmt), "yyyy-MM-dd HH:mm:ss.SSSSSS"),
                    reformat_date("t", fmt, fmt)).collect()
    for text, (read, printed) in zip(texts, got):
        try:
            want = dt.datetime.strptime(text or "", fmt)
        except ValueError:
            assert read is printed is None
            continue
        assert (read, printed) == (want.strftime("%Y-%m-%d %H:%M:%S.%f"), want.strftime(fmt))
