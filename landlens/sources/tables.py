"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema (rather than trusting whatever a file carries) makes a
missing or retyped column fail when the plan is built, before any data is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, str] = {
    "land_sale": (
        "row_id BIGINT, land_parcel_name STRING, latitude DOUBLE, longitude DOUBLE, "
        "date_award STRING, launch_date_index INT, close_date_index INT, "
        "site_area_sqm DOUBLE, gpr DOUBLE, gfa_sqm DOUBLE, land_use_type STRING, "
        "project_type STRING, num_bids INT, successful_price DOUBLE, source_file STRING, "
        "ingested_at TIMESTAMP_NTZ"
    ),
    "address_point": (
        "address_dwid BIGINT, address_text STRING, postal_code STRING, zone STRING, "
        "region STRING, latitude DOUBLE, longitude DOUBLE"
    ),
    "poi_point": "poi_id BIGINT, poi_name STRING, poi_type STRING, latitude DOUBLE, longitude DOUBLE",
    "tender_page": "doc_id BIGINT, page_no INT, text STRING, extracted_at TIMESTAMP_NTZ",
    "tender_row": (
        "doc_id BIGINT, page_no INT, table_no INT, row_no INT, cells ARRAY<STRING>, "
        "extracted_at TIMESTAMP_NTZ"
    ),
    "geocode_request": "request_id BIGINT, address STRING, region STRING, requested_at TIMESTAMP_NTZ",
    "gazetteer_hit": (
        "query STRING, candidate_rank INT, latitude DOUBLE, longitude DOUBLE, display_name STRING"
    ),
    "master_column": "column_pos INT, column_name STRING, data_type STRING",
}


def schema_of(name: str) -> T.StructType:
    """The declared schema of input table ``name``."""
    return T._parse_datatype_string(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Only ``columns`` are kept when given, so the Parquet scan reads just those.
    """
    df = spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def check_stored_columns(spark: SparkSession, data_dir: str, name: str, columns: list[str]) -> None:
    """Fail before any data is read when the stored table lacks a required column or
    stores it with another type than declared.

    A read with a declared schema fills a column missing from the files with NULLs, so
    the files' own schema (taken from their footers) is what is checked.
    """
    stored = spark.read.parquet(table_path(data_dir, name)).schema
    declared = schema_of(name)
    have = {f.name: f.dataType for f in stored.fields}
    missing = [c for c in columns if c not in have]
    if missing:
        raise ValueError(f"{name} lacks required columns: {missing}")
    wrong = [c for c in columns if have[c] != declared[c].dataType]
    if wrong:
        raise ValueError(f"{name} stores columns with other types than declared: {wrong}")


def require_columns(df: DataFrame, columns: list[str], what: str = "input") -> None:
    """Fail before running when ``df`` lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {missing}")
