"""Prepared sale records agree with a plain-Python statement of the preparation, over whole tables."""

from __future__ import annotations

import os

import pandas as pd
import pytest

import brute as B
from conftest import DATA_ROOT, rows_of
from landlens.plans import sales

FOLDERS = [os.path.join(DATA_ROOT, "sf0.01"), os.path.join(DATA_ROOT, "odd")]
METRICS = ("site_area_sqm", "gpr", "gfa_sqm")


def _table(folder: str, name: str) -> list[dict]:
    found = pd.read_parquet(os.path.join(folder, f"{name}.parquet"))
    return [dict(zip(found.columns, r)) for r in rows_of(found, list(found.columns))]


def _prepared(row: dict, columns: list[str]) -> tuple:
    """Ids from the row as it was delivered, then the metrics, the master columns and the land use."""
    name, lat, lon = row["land_parcel_name"], row["latitude"], row["longitude"]
    out = {**row, "land_parcel_id": B.parcel_id(name, lat, lon),
           "sg_gls_id": B.sale_id(name, lat, lon, row["date_award"], row["site_area_sqm"]),
           "land_use_type": B.land_use_group(row["land_use_type"]),
           **dict(zip(METRICS, B.balance(*(row[m] for m in METRICS))))}
    return tuple(out.get(c) for c in columns)


def _same(got: list[tuple], want: list[tuple], columns: list[str]) -> None:
    exact = [i for i, c in enumerate(columns) if c not in METRICS]

    def key(row: tuple) -> tuple[str, str]:
        return repr([row[i] for i in exact]), repr([None if x is None else round(x, 3) for x in map(row.__getitem__, rest)])

    rest = [i for i, c in enumerate(columns) if c in METRICS]
    assert len(got) == len(want)
    for a, b in zip(sorted(got, key=key), sorted(want, key=key)):
        assert [a[i] for i in exact] == [b[i] for i in exact]
        assert [a[i] for i in rest] == [None if b[i] is None else pytest.approx(b[i], rel=1e-9) for i in rest]


def _columns(folder: str) -> list[str]:
    return [r["column_name"] for r in sorted(_table(folder, "master_column"), key=lambda r: r["column_pos"])]


@pytest.mark.parametrize("folder", FOLDERS)
def test_every_row_is_prepared_by_its_own_values(spark, folder):
    columns = _columns(folder)
    found = sales.preprocess_sales(spark, folder)
    assert found.columns == columns
    want = [_prepared(r, columns) for r in _table(folder, "land_sale")]
    _same([tuple(r) for r in found.collect()], want, columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_the_latest_version_of_each_record_is_loaded(spark, folder):
    columns = _columns(folder)
    latest: dict = {}

    def order(row: dict) -> tuple:
        return tuple((row[c] is not None, row[c] or "") if c != "ingested_at" else (row[c] is not None, str(row[c]))
                     for c in ("ingested_at", "source_file", "land_parcel_name"))

    for row in _table(folder, "land_sale"):
        held = latest.get(row["row_id"])
        if held is None or order(row) > order(held):
            latest[row["row_id"]] = row
    found = [tuple(r) for r in sales.sale_records_load(spark, folder).collect()]
    _same(found, [_prepared(r, columns) for r in latest.values()], columns)
