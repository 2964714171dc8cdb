"""Writers and loaders: exports read back exactly, gates decide what is written, loads
replace their output, and merges are repeatable."""

from __future__ import annotations

import csv
import glob
import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from conftest import SF, SF_SMALL, assert_same_rows
from landlens.operators.records import latest_versions
from landlens.plans import places, sales, tenders
from landlens.sinks.export import export_tables
from landlens.sinks.publish import filled, gated_publish, parquet_writer
from landlens.sources.tables import read_table, require_columns

ROW_SCHEMA = "doc_id long, page_no int, table_no int, row_no int, cells array<string>"

# Made-up table rows with awkward cells: separators, quotes, line breaks, NULL and blanks.
ODD_ROWS = [
    (1, 1, 0, 0, ["Item", "Description", "Area, sqm"]),
    (1, 1, 0, 1, ["1", 'Block "A"', "1,218.8"]),
    (1, 1, 0, 2, ["", None, "line\nbreak"]),
    (1, 1, 0, 3, ["  spaced  ", "", ""]),
    (1, 1, 1, 0, [""]),
    (1, 1, 1, 1, ["x|y", "<b>&</b>"]),
    (2, 3, 0, 0, ["only"]),
]


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="sink-test-")


def test_csv_export_reads_back_the_same_cells(spark):
    rows = spark.createDataFrame(ODD_ROWS, ROW_SCHEMA)
    out = os.path.join(_fresh(), "export")
    report = export_tables(rows, out, "CSV")
    got = {(r["doc_id"], r["page_no"], r["table_no"]): (r["row_count"], r["max_cells"]) for r in report.collect()}
    assert got == {(1, 1, 0): (4, 3), (1, 1, 1): (2, 2), (2, 3, 0): (1, 1)}
    for (doc, page, table), _ in got.items():
        files = glob.glob(os.path.join(out, f"doc_id={doc}", f"page_no={page}", f"table_no={table}", "part-*"))
        assert len(files) == 1
        with open(files[0], newline="") as fh:
            back = [row for row in csv.reader(fh)]
        want = [[c if c is not None else "" for c in cells] for d, p, t, _, cells in sorted(ODD_ROWS)
                if (d, p, t) == (doc, page, table)]
        assert back == want


@pytest.mark.parametrize("fmt", ["json", "html", "Markdown"])
def test_other_export_formats_write_one_output_per_table(spark, fmt):
    rows = spark.createDataFrame(ODD_ROWS, ROW_SCHEMA)
    out = os.path.join(_fresh(), "export")
    export_tables(rows, out, fmt).collect()
    assert len(glob.glob(os.path.join(out, "doc_id=*", "page_no=*", "table_no=*"))) == 3


def test_unknown_export_format_fails_before_writing(spark):
    rows = spark.createDataFrame(ODD_ROWS, ROW_SCHEMA)
    out = os.path.join(_fresh(), "export")
    with pytest.raises(ValueError):
        export_tables(rows, out, "xlsx")
    assert not os.path.exists(out)


def test_gates_decide_what_is_written(spark):
    root = _fresh()
    frames = [spark.range(3), spark.range(0), spark.range(5), spark.range(2)]
    gates = [np.bool_(True), filled("id"), lambda df: df.count() == 5]
    manifest = gated_publish(spark, frames, ["a", "b", "c", "d"], gates, parquet_writer(root)).collect()
    assert [(r["position"], r["table_name"], r["written"], r["row_count"], r["column_count"]) for r in manifest] == [
        (1, "a", True, 3, 1), (2, "b", False, 0, 1), (3, "c", True, 5, 1), (4, "d", False, 2, 1)]
    assert sorted(os.listdir(root)) == ["a", "c"]


def test_unequal_frames_and_names_write_nothing(spark):
    root = _fresh()
    with pytest.raises(ValueError):
        gated_publish(spark, [spark.range(1), spark.range(2)], ["only"], [True, True], parquet_writer(root))
    assert os.listdir(root) == []


def test_single_frame_and_gate_may_be_bare(spark):
    root = _fresh()
    manifest = gated_publish(spark, spark.range(4), "t", True, parquet_writer(root)).collect()
    assert manifest[0]["written"] and manifest[0]["row_count"] == 4


def test_address_csv_round_trip(spark):
    got = places.address_csv_scan(spark, SF_SMALL, out=os.path.join(_fresh(), "csv"))
    want = read_table(spark, SF_SMALL, "address_point").select(
        "address_dwid", "zone", "region", "latitude", "longitude").toPandas().rename(columns={"address_dwid": "poi_b"})
    # A missing value is written as an empty field and reads back as NULL; empty text is
    # written quoted and reads back as empty text.
    assert_same_rows(got, want, float_tol=0.0)


def test_missing_required_column_fails_before_running(spark, tmp_path):
    import pyarrow.parquet as pq
    rows = pq.read_table(os.path.join(SF_SMALL, "land_sale.parquet")).drop(["gpr"])
    pq.write_table(rows, str(tmp_path / "land_sale.parquet"))
    pq.write_table(pq.read_table(os.path.join(SF_SMALL, "master_column.parquet")),
                   str(tmp_path / "master_column.parquet"))
    out = tmp_path / "records"
    with pytest.raises(ValueError, match="gpr"):
        sales.sale_records_load(spark, str(tmp_path), out=str(out))
    assert not out.exists()
    with pytest.raises(ValueError, match="gpr"):
        require_columns(read_table(spark, SF_SMALL, "land_sale").drop("gpr"), sales.SALE_REQUIRED, "land_sale")


def test_sale_records_load_replaces_its_output(spark):
    out = os.path.join(_fresh(), "records")
    first = sales.sale_records_load(spark, SF_SMALL, out=out)
    n = first.count()
    second = sales.sale_records_load(spark, SF_SMALL, out=out)
    assert second.count() == n == second.select("row_id").distinct().count()


def test_latest_versions_merge_is_repeatable(spark):
    root = _fresh()
    first = sales.sale_latest_versions(spark, SF, root=root).toPandas()
    again = sales.sale_latest_versions(spark, SF, root=root)
    assert_same_rows(again, first)
    raw = pd.read_parquet(os.path.join(SF, "land_sale.parquet"))
    versions = raw.drop_duplicates().groupby("row_id").size()
    got = first.set_index("row_id")["versions"]
    assert (got.sort_index() == versions.sort_index()).all()


def test_latest_versions_do_not_depend_on_row_order(spark):
    rows = read_table(spark, SF, "land_sale")
    a = latest_versions(rows).toPandas()
    b = latest_versions(rows.repartition(7).orderBy("successful_price")).toPandas()
    assert_same_rows(spark.createDataFrame(b), a)


def test_tender_summary_load_reports_ambiguous_documents(spark):
    got = tenders.tender_summary_load(spark, SF, out=os.path.join(_fresh(), "summary"))
    assert got.count() == got.select("doc_id").distinct().count()
    pages = pd.read_parquet(os.path.join(SF, "tender_page.parquet"))
    assert got.count() == pages["doc_id"].nunique()
    ambiguous = tenders.ambiguous_summaries(got).collect()
    assert all(len(r["ambiguous_fields"]) > 0 for r in ambiguous)


def test_latest_versions_merge_in_deliveries_equals_one_merge(spark, tmp_path):
    import pyarrow.parquet as pq
    full = pq.read_table(os.path.join(SF, "land_sale.parquet"))
    ordered = full.sort_by([("ingested_at", "descending")])
    half = ordered.slice(0, full.num_rows // 2)
    first_dir, second_dir = tmp_path / "first", tmp_path / "second"
    first_dir.mkdir()
    second_dir.mkdir()
    pq.write_table(half, str(first_dir / "land_sale.parquet"))
    # The second delivery repeats every row of the first, newer and older versions alike.
    pq.write_table(full, str(second_dir / "land_sale.parquet"))
    root = str(tmp_path / "merged")
    sales.sale_latest_versions(spark, str(first_dir), root=root)
    got = sales.sale_latest_versions(spark, str(second_dir), root=root)
    once = sales.sale_latest_versions(spark, SF, root=str(tmp_path / "once"))
    assert_same_rows(got, once.toPandas())
    again = sales.sale_latest_versions(spark, str(second_dir), root=root)
    assert_same_rows(again, once.toPandas())


def test_zoned_records_fill_zone_and_region_from_first_address(spark):
    from landlens.plans import locations
    zoned = locations.sale_records_zoned(spark, SF, out=os.path.join(_fresh(), "zoned")).toPandas().set_index("row_id")
    plain = sales.sale_records_load(spark, SF, out=os.path.join(_fresh(), "plain")).toPandas().set_index("row_id")
    first = locations.sale_zone_first(spark, SF).toPandas().set_index("row_id")
    assert list(zoned.columns) == list(plain.columns) and len(zoned) == len(plain)
    other = [c for c in plain.columns if c not in ("zone", "region")]
    assert_same_rows(spark.createDataFrame(zoned[other].reset_index()), plain[other].reset_index())
    joined = zoned[["zone", "region"]].join(first[["zone", "region"]], rsuffix="_first")
    both = joined.dropna(subset=["zone_first"])
    assert (both["zone"] == both["zone_first"]).all()
    assert joined.loc[~joined.index.isin(first.index), ["zone", "region"]].isna().all().all()


def test_sale_records_publish_writes_only_frames_passing_their_gates(spark):
    from landlens.plans import locations
    root = _fresh()
    manifest = places.sale_records_publish(spark, SF_SMALL, root=root).orderBy("position").collect()
    assert [(r["position"], r["table_name"]) for r in manifest] == [(1, "gls_sale"), (2, "gls_sale_zone")]
    frames = [sales.sale_records_load(spark, SF_SMALL, out=os.path.join(_fresh(), "a")),
              locations.sale_zone_lookup(spark, SF_SMALL, out=os.path.join(_fresh(), "b"))]
    for r, frame in zip(manifest, frames):
        # Records without a parcel name have no sale id; they are published with the others.
        assert r["written"] and os.path.exists(os.path.join(root, r["table_name"]))
        assert (r["row_count"], r["column_count"]) == (frame.count(), len(frame.columns))
    assert spark.read.parquet(os.path.join(root, "gls_sale")).where("sg_gls_id is null").count() > 0


def test_lookup_tables_publish_follows_fixed_gates(spark):
    root = _fresh()
    manifest = places.lookup_tables_publish(spark, SF_SMALL, root=root).orderBy("position").collect()
    assert [(r["table_name"], r["written"]) for r in manifest] == [
        ("address_ref", True), ("poi_ref", False), ("geocode_req", True)]
    assert sorted(os.listdir(root)) == ["address_ref", "geocode_req"]
