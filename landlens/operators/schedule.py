"""Typed schedule items and sale records from what tender documents hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landlens.functions.categories import land_use_regroup
from landlens.functions.text import extract_numbers, slug_id, strip_whitespace
from landlens.operators.records import align_columns, balance_metrics
from landlens.operators.tables import TABLE_KEYS, merge_split_rows
from landlens.operators.tender import SUMMARY_FIELDS, has_field_label, tender_summary

#: Header names of a schedule and the column that each gives.
HEADERS = {"item": "item", "description": "description", "area (sqm)": "area_sqm", "gfa (sqm)": "gfa_sqm",
           "gpr": "gpr", "use": "land_use_group", "remarks": "remarks"}
NUMBERS = ("area_sqm", "gfa_sqm", "gpr")


def with_header(rows: DataFrame, keys=TABLE_KEYS, order: str = "row_no", cells: str = "cells") -> DataFrame:
    """``rows`` with ``header``, the cells of their table's first row, and ``known``: whether any
    of them is one of the names in ``HEADERS``, ignoring case and outer white space."""
    first = F.first(cells).over(Window.partitionBy(*keys).orderBy(order, cells))
    names = F.transform("header", lambda c: F.lower(strip_whitespace(c)))
    known = F.coalesce(F.arrays_overlap(names, F.array(*map(F.lit, HEADERS))), F.lit(False))
    return rows.withColumn("header", first).withColumn("known", known)


def schedule_items(rows: DataFrame, limit: float = 0.7) -> DataFrame:
    """One typed row per item of the tables whose header has a known name.

    ``rows`` come from :func:`with_header`. Split rows are repaired first. Headers, their
    repetitions further down and the fragments folded into either give no item. Columns are
    found by name, the leftmost of equal names; what a table lacks is NULL.
    """
    titled = rows.where("known").withColumn("is_header", F.col("cells") == F.col("header"))
    items = merge_split_rows(titled, limit, drop=True).where("not is_header")
    names = F.transform("header", lambda c: F.lower(strip_whitespace(c)))
    items = items.withColumn("names", names)

    def value(name: str, column: str):
        at = F.array_position("names", name).cast("int")
        cell = F.when(at > 0, F.get("cells", at - 1))
        if column in NUMBERS:
            cell = F.get(extract_numbers(cell, decimal=True, ignore_sep=","), 0)
        return (land_use_regroup(cell) if column == "land_use_group" else cell).alias(column)

    return items.select(*TABLE_KEYS, "row_no", *[value(name, column) for name, column in HEADERS.items()]).select(
        *TABLE_KEYS, "row_no", "item", "description", *NUMBERS, "land_use_group", "remarks")


def tender_sale_records(pages: DataFrame, schema: T.StructType) -> DataFrame:
    """A sale record in the master ``schema`` for every page that describes a parcel.

    A page does if it has at least one of the header fields. Floor area, plot ratio and site
    area complete each other. Tenders state neither coordinates nor an award, so both ids are the slug of
    the parcel's name, and what only an award decides is NULL. Works page by page.
    """
    # Spark works out every field several times in the second filter, so pages without a label leave before it.
    labelled = pages.where(has_field_label("text"))
    found = tender_summary(labelled).where(F.coalesce(*[F.col(c).cast("string") for c in SUMMARY_FIELDS]).isNotNull())
    slug = slug_id("parcel_name")
    records = balance_metrics(found).select(
        "doc_id", "page_no", slug.alias("sg_gls_id"), slug.alias("land_parcel_id"),
        F.col("parcel_name").alias("land_parcel_name"), "site_area_sqm", "gpr", "gfa_sqm")
    source = [records.schema["doc_id"], records.schema["page_no"]]
    return align_columns(records, T.StructType([*source, *schema.fields]), cast=True)
