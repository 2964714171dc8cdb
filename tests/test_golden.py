"""Golden cases: small hand-built inputs with known answers, one per rule worth pinning."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from landlens.functions.categories import land_use_regroup, project_type_regroup
from landlens.functions.dates import reformat_date, time_diff, time_index, time_index_inferred
from landlens.functions.text import (double_text, extract_bracketed, extract_numbers, first_number,
                                     reduce_space, remove_brackets, slug_id, split_gfa_gpr, strip_whitespace, title_case)
from landlens.operators.records import balance_metrics, derive_ids, parcel_id_col


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_number_extraction_examples(spark):
    texts = ["$12.3", "-5.5", "x -5", "none", "1,234.5", "1_000", "inf", "nan", " 7e2 ", ".5", None]
    assert _one(spark, texts, lambda c: extract_numbers(c, decimal=True)) == [
        [12.3], [-5.5], [5.0], [], [1.0, 234.5], [1.0, 0.0], [], [], [700.0], [0.5], None]
    assert _one(spark, ["$12.3"], lambda c: extract_numbers(c)) == [[12.0, 3.0]]
    assert _one(spark, ["$1,234,567.05"], lambda c: extract_numbers(c, decimal=True, ignore_sep=",")) == [
        [1234567.05]]
    assert _one(spark, ["123a456,789.654", "no digits", "3.5"], lambda c: extract_numbers(c, ignore_sep="any")) == [
        [123456789654.0], [], [3.5]]
    assert _one(spark, ["5 6 7", "557 Lorong Kalo Road #03-120", "9"], lambda c: extract_numbers(c, keep="1-3")) == [
        [5.0, 7.0], [557.0, 120.0], [9.0]]
    # Word boundaries still find the number after a currency sign.
    assert _one(spark, ["$10.5 x10"], lambda c: extract_numbers(c, decimal=True, between_spaces=True)) == [[10.5]]
    assert _one(spark, ["a 4 b 5", "none"], lambda c: first_number(c)) == [4.0, None]


def test_brackets_spaces_and_case(spark):
    assert _one(spark, ["a (b) c (d)", "a(b(c)d)", "no group", None], extract_bracketed) == [
        ["b", "d"], ["b(c"], [], None]
    assert _one(spark, ["A (x) B", "Name station (NS1 / EW2)", "(a)b"], lambda c: remove_brackets(c, True)) == [
        "AB", "Name station", "b"]
    assert _one(spark, ["A (x) B"], remove_brackets) == ["A x B"]
    assert _one(spark, ["  a   b \t", "　x ", "a\tb", None], reduce_space) == ["a b", "x", "a\tb", None]
    assert _one(spark, ["king's road / one-north", "1st AVE"], title_case) == ["King'S Road / One-North", "1St Ave"]


def test_slug_and_coordinate_text(spark):
    slugs = _one(spark, ["King's Rd 1", "x" * 70, "Ñandú Park", None], slug_id)
    assert slugs[0] == "kingsrd1" + "0" * 56
    assert slugs[1] == "x" * 70
    assert slugs[2].startswith("ñandúpark") and len(slugs[2]) == 64
    assert slugs[3] is None
    assert _one(spark, [1.3, 0.0, 103.62, 0.0001, 1e-05, -2.5e-07, 1e16], double_text, "double") == [
        "1.3", "0.0", "103.62", "0.0001", "0.00001", "-0.00000025", "10000000000000000.0"]


def test_categories(spark):
    uses = ["Recreation", "Technology Park", "Hotel", "White site", "Commercial & Residential", "", None,
            "Condominium"]
    assert _one(spark, uses, land_use_regroup) == [
        "mixed", "residential", "others", "mixed", "mixed", None, None, "residential"]
    types = ["1. EC", "COMMERCIAL", "Commercial", "Flats", "semid-house", "Hotel", "123", "", None]
    assert _one(spark, types, project_type_regroup) == [
        "exec condo", "condo", "commercial", "condo", "others", "hotel", "others", None, None]


def test_dates(spark):
    texts = ["5/3/2021", "05/03/2021", "2021-03-05", "5 March 2021", "5 MARCH 2021", "31/02/2020", "pending",
             "", None]
    assert _one(spark, texts, lambda c: time_index(c, "%d/%m/%Y", "M")) == [
        202103, 202103, None, None, None, None, None, None, None]
    assert _one(spark, ["5/3/2021"], lambda c: time_index(c, "%d/%m/%Y", "d")) == [20210305]
    assert _one(spark, ["5/3/2021"], lambda c: time_index(c, "%d/%m/%Y", "Y")) == [2021]
    assert _one(spark, texts, lambda c: time_index_inferred(c, "M")) == [
        202103, 202103, 202103, 202103, 202103, None, None, None, None]
    # The unit is honoured with an inferred format too.
    assert _one(spark, ["5/3/2021"], lambda c: time_index_inferred(c, "d")) == [20210305]
    assert _one(spark, ["2021-03-05", "5/3/2021", "2021-02-30"], lambda c: reformat_date(c, "%Y-%m-%d")) == [
        "05/03/2021", None, None]


def test_time_differences(spark):
    df = spark.createDataFrame([(20210301, 20210201), (20210201, 20210301), (20200230, 20200101), (None, 1)],
                               "a int, b int")
    rows = df.select(time_diff("a", "b", "D"), time_diff("a", "b", "W"), time_diff("a", "b", "M"),
                     time_diff("a", "b", "Y"), time_diff("a", "b", "h")).collect()
    assert tuple(rows[0]) == (28.0, 4.0, 28 / 30.436875, 28 / 365.2425, 672.0)
    assert rows[1][0] == -28.0
    assert rows[2][0] is None and rows[3][0] is None
    with pytest.raises(ValueError):
        time_diff("a", "b", "fortnight")


def test_balance_metrics_order_and_divisors(spark):
    rows = [(1, 100.0, 2.0, None), (2, 100.0, 0.0, 200.0), (3, None, 2.0, 200.0), (4, float("nan"), 0.0, 0.0),
            (5, 0.0, 0.0, 50.0), (6, None, None, None)]
    df = spark.createDataFrame(rows, "id int, site_area_sqm double, gpr double, gfa_sqm double")
    got = {r["id"]: (r["site_area_sqm"], r["gpr"], r["gfa_sqm"]) for r in balance_metrics(df).collect()}
    assert got[1] == got[2] == got[3] == (100.0, 2.0, 200.0)
    assert got[4] == (None, None, None)
    assert got[5] == (None, None, 50.0)
    assert got[6] == (None, None, None)
    legacy = {r["id"]: r["site_area_sqm"] for r in balance_metrics(df, legacy_area=True).collect()}
    assert legacy[3] == 400.0


def test_ids_hash_integer_month_and_fall_back_to_slug(spark):
    rows = [("Alpha Road", 1.3, 103.8, "5/3/2021", 100.0), ("Alpha Road", None, 103.8, "5/3/2021", 100.0),
            ("Alpha Road", 1.3, 103.8, "pending", 100.0), ("Alpha Road", 1.3, 103.8, "5/3/2021", None),
            (None, 1.3, 103.8, "5/3/2021", 100.0)]
    df = spark.createDataFrame(rows, "land_parcel_name string, latitude double, longitude double, "
                                     "date_award string, site_area_sqm double")
    out = derive_ids(df).collect()
    import hashlib
    parcel = hashlib.sha256(b"Alpha Road1.3103.8").hexdigest()
    slug = "alpharoad" + "0" * 55
    assert out[0]["land_parcel_id"] == parcel
    assert out[0]["sg_gls_id"] == hashlib.sha256((parcel + "202103").encode()).hexdigest()
    assert out[1]["land_parcel_id"] == slug and out[1]["sg_gls_id"] == slug
    assert out[2]["sg_gls_id"] == slug and out[3]["sg_gls_id"] == slug
    assert out[4]["land_parcel_id"] is None and out[4]["sg_gls_id"] is None
    assert derive_ids(df).columns[:2] == ["sg_gls_id", "land_parcel_id"]
    assert [r[0] for r in df.select(parcel_id_col(df)).collect()][0] == parcel


def test_gfa_or_gpr(spark):
    arrays = [[200.0], [200.5], [1000.0, 3.0], [], [1.0, 2.0, 3.0], None]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)], "i int, a array<double>")
    got = [tuple(r) for r in df.orderBy("i").select(split_gfa_gpr("a").alias("s")).select("s.*").collect()]
    assert got == [(None, 200.0), (200.5, None), (1000.0, 3.0), (None, None), (None, None), (None, None)]


def test_geocoding_rules(spark):
    from landlens.operators.geocode import geocode_batch
    # Made-up addresses and gazetteer candidates.
    requests = spark.createDataFrame(
        [(1, "inside", "East"), (2, "far", "East"), (3, "far", None), (4, "unknown", "East"), (5, None, "East"),
         (6, "edge", "East"), (7, "far", "West"), (8, "tied", None)],
        "request_id long, address string, region string")
    hits = spark.createDataFrame(
        [("inside", 2, 1.5, 104.0), ("inside", 1, 1.4, 103.9), ("far", 1, 50.0, 10.0), ("far,East", 1, 60.0, 20.0),
         ("far,East", 1, 40.0, 30.0), ("edge", 1, 35.0, 135.0), ("tied", 1, 2.0, 104.5), ("tied", 1, 2.0, 104.1)],
        "query string, candidate_rank int, latitude double, longitude double").withColumn("display_name", F.lit("x"))
    got = {r["request_id"]: (r["latitude"], r["longitude"], r["source"])
           for r in geocode_batch(requests, hits).collect()}
    assert got[1] == (1.4, 103.9, "address")
    # Outside the box: the region-qualified best candidate is taken unchecked.
    assert got[2] == (40.0, 30.0, "address_region")
    assert got[3] == (None, None, None) and got[7] == (None, None, None)
    assert got[4] == (None, None, None) and got[5] == (None, None, None)
    assert got[6] == (35.0, 135.0, "address")
    assert got[8] == (2.0, 104.1, "address")


def test_white_space_is_trimmed_without_a_pattern(spark):
    spaces = [chr(c) for c in range(0x110000) if chr(c).isspace()]
    texts = [f"{s}\u200b a{s}b\x00{s}{s}" for s in spaces] + ["".join(spaces), "", "a", "\u00e9\u3000", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip_whitespace("t").alias("own"))
    assert {r["t"]: r["own"] for r in got.collect()} == {t: None if t is None else t.strip() for t in texts}
    assert "regexp" not in got._jdf.queryExecution().optimizedPlan().toString()  # a pattern tries every space of a long text
