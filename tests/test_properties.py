"""Properties over generated texts: the Column builders agree with the plain-Python rules,
and ids do not depend on how rows are partitioned."""

from __future__ import annotations

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute as B
from landlens.functions.text import (extract_bracketed, extract_numbers, reduce_space, remove_brackets,
                                     slug_id, title_case)
from landlens.operators.records import parcel_id_col

ALPHABET = "0123456789 .,+-eE$()/#abcXYZé Ñ\t\n 　"
TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=24)), min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _apply(spark, texts, **exprs):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    rows = df.orderBy("i").select(*[e(F.col("v")).alias(k) for k, e in exprs.items()]).collect()
    return {k: [r[k] for r in rows] for k in exprs}


def _tuple(v):
    return None if v is None else tuple(v)


@SETTINGS
@given(texts=TEXTS)
def test_number_rules(spark, texts):
    got = _apply(spark, texts,
                 ints=lambda c: extract_numbers(c),
                 decs=lambda c: extract_numbers(c, decimal=True),
                 nosep=lambda c: extract_numbers(c, decimal=True, ignore_sep=","),
                 joined=lambda c: extract_numbers(c, ignore_sep="any"),
                 kept=lambda c: extract_numbers(c, keep="1,3"))
    assert [_tuple(x) for x in got["ints"]] == [_tuple(B.numbers(t)) for t in texts]
    assert [_tuple(x) for x in got["decs"]] == [_tuple(B.numbers(t, decimal=True)) for t in texts]
    assert [_tuple(x) for x in got["nosep"]] == [_tuple(B.numbers(t, decimal=True, sep=",")) for t in texts]
    assert [_tuple(x) for x in got["joined"]] == [_tuple(B.joined_number(t)) for t in texts]
    assert [_tuple(x) for x in got["kept"]] == [_tuple(B.numbers_at(t, [1, 3])) for t in texts]


@SETTINGS
@given(texts=TEXTS)
def test_text_rules(spark, texts):
    got = _apply(spark, texts, spaces=reduce_space, groups=extract_bracketed, plain=remove_brackets,
                 nogroups=lambda c: remove_brackets(c, True), slug=slug_id, title=title_case,
                 sha=lambda c: F.sha2(c, 256))
    assert got["spaces"] == [B.reduce_space(t) for t in texts]
    assert [_tuple(x) for x in got["groups"]] == [None if t is None else tuple(B.bracketed(t)) for t in texts]
    assert got["plain"] == [B.no_brackets(t) for t in texts]
    assert got["nogroups"] == [B.no_groups(t) for t in texts]
    assert got["slug"] == [B.slug(t) for t in texts]
    assert got["title"] == [None if t is None else B.title(t) for t in texts]
    assert got["sha"] == [None if t is None else hashlib.sha256(t.encode()).hexdigest() for t in texts]


# Subnormal doubles are left out: on Java 17 Spark prints some of them with more digits
# than the shortest text (4.9E-324 for 5e-324), which no coordinate comes near.
COORD = st.one_of(st.none(), st.just(float("nan")), st.floats(-90, 90, allow_subnormal=False),
                  st.floats(-1e-3, 1e-3, allow_subnormal=False))


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), COORD, COORD),
                     min_size=1, max_size=30))
def test_parcel_ids_depend_only_on_their_row(spark, rows):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                               "i int, land_parcel_name string, latitude double, longitude double")
    one = {r["i"]: r["id"] for r in df.select("i", parcel_id_col(df).alias("id")).collect()}
    spread = df.repartition(5, "land_parcel_name")
    other = {r["i"]: r["id"] for r in spread.select("i", parcel_id_col(spread).alias("id")).collect()}
    assert one == other
    assert [one[i] for i in range(len(rows))] == [B.parcel_id(*r) for r in rows]


CELL = st.one_of(st.none(), st.sampled_from(["", " ", "a", "bc", "1,2"]))
