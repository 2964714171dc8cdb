"""Schedule items, sale records from tenders, and tables in markup, against plain Python."""

from __future__ import annotations

import glob
import html

import pandas as pd
import pytest

import brute as B
from landlens.operators.schedule import schedule_items, tender_sale_records, with_header
from landlens.plans import tenders

ROWS = "doc_id long, page_no int, table_no int, row_no int, cells array<string>"
NAMES = ["item", "description", "area (sqm)", "gfa (sqm)", "gpr", "use", "remarks"]


def test_headers_in_any_order_and_unknown_ones(spark, tmp_dir):
    rows = [(1, 1, 0, 0, [" GPR ", "USE", "gpr", None]), (1, 1, 0, 1, ["2.5 x", "Hotel", "9", "z"]),
            (1, 1, 0, 2, ["", "", "", "more"]), (1, 1, 0, 3, [" GPR ", "USE", "gpr", None]), (1, 1, 0, 4, []),
            (1, 1, 1, 0, ["Name"]), (1, 1, 1, 1, ["x"]), (1, 1, 2, 5, [])]
    titled = with_header(spark.createDataFrame(rows, ROWS))
    assert {(r["table_no"], r["row_no"]) for r in titled.where("not known").collect()} == {(1, 0), (1, 1), (2, 5)}
    got = sorted(tuple(r)[3:] for r in schedule_items(titled).collect())
    assert got == [(1, None, None, None, None, 2.5, "others", None), (4, None, None, None, None, None, None, None)]


ODD = ["a|b", "\\", "\\|", "*x* _y_ `z`", "<br>", "&#124; &amp;", "l1\nl2\r\nl3\r", " \t in \t ", "", None,
       "www.example.com a@b.example", "</td><td>", "| --- |", "[a](b)", "\x0b x \x0c", "é \u0085"]


def test_only_pages_with_a_label_are_searched_for_fields(spark):
    # Made-up pages: labels and values over line breaks, a label without a value, none at all, and a repeated page.
    texts = ["LAND PARCEL AT SEA LINK \n", "DATE OF\nLAUNCH : 1 May\n 2008 DATE", "gross floor  area:1,2\n00 sqm", "GPR : 2.1",
             "SITE AREA : none M GPR : x", "to be announced: M", "", None, " \n\u3000", "GPR : 2.1"]
    pages = spark.createDataFrame([(i, 1, t) for i, t in enumerate(texts)] + [(3, 1, "GPR : 2.1")], "doc_id long, page_no int, text string")
    schema = spark.createDataFrame([], "land_parcel_name string, gpr double, gfa_sqm double").schema
    found = tender_sale_records(pages, schema)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == [
        (0, 1, "Sea Link", None, None), (1, 1, None, None, None), (2, 1, None, None, 1200.0), (3, 1, None, 2.1, None),
        (3, 1, None, 2.1, None), (9, 1, None, 2.1, None)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    fields = plan[plan.index("Filter "):]
    assert -1 < fields.find("RLIKE(coalesce(text") < fields.find("regexp_extract_all")
