"""Text audits for a person to read: length profiles, letter-case checks, length filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _long_form(df: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """(id, column_name, value) with one row per id and audited column."""
    return df.select(F.col(id_col), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("kv")).select(id_col, "kv.column_name", "kv.value")


def text_length_findings(df: DataFrame, id_col: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Length statistics per column and the ids at each extreme, one row per id.

    Returns ``(summary, findings)``. ``summary`` has ``column_name, length_low,
    length_high, length_mean, length_std`` (sample deviation; NULL below two values);
    ``findings`` has ``column_name, extreme ('low' or 'high'), id``. Lengths are in code
    points and NULL values are skipped, so a column of only NULLs has NULL statistics and
    no findings; repeated rows count each time.
    """
    long = _long_form(df, id_col, columns).withColumn("len", F.length("value"))
    summary = long.groupBy("column_name").agg(
        F.min("len").cast("int").alias("length_low"), F.max("len").cast("int").alias("length_high"),
        F.avg("len").alias("length_mean"), F.stddev_samp("len").alias("length_std"))
    # One row per audited column: bounded by the column list, so broadcasting is safe.
    ext = long.join(F.broadcast(summary.select("column_name", "length_low", "length_high")), "column_name")
    findings = ext.select("column_name", F.explode(F.array(
        F.when(F.col("len") == F.col("length_low"), F.lit("low")),
        F.when(F.col("len") == F.col("length_high"), F.lit("high")))).alias("extreme"),
        F.col(id_col).alias("id")).where(F.col("extreme").isNotNull()).distinct()
    return summary, findings


def text_length_profile(df: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """``text_length_findings`` with the extreme ids gathered into ascending arrays."""
    summary, findings = text_length_findings(df, id_col, columns)
    ids = findings.groupBy("column_name").agg(
        F.array_sort(F.collect_set(F.when(F.col("extreme") == "low", F.col("id")))).alias("low_ids"),
        F.array_sort(F.collect_set(F.when(F.col("extreme") == "high", F.col("id")))).alias("high_ids"))
    return summary.join(ids, "column_name", "left").select(
        "column_name", "length_low", "length_high", "length_mean", "length_std", "low_ids", "high_ids")


def text_case_audit(df: DataFrame, id_col: str, columns: list[str], case: str = "lower") -> DataFrame:
    """Rows whose value starts with an ASCII letter of ``case`` ('lower' or 'upper').

    One row per (column_name, id). Leading spaces are not skipped; NULL and '' give no
    row; columns without hits have no rows.
    """
    if case not in ("lower", "upper"):
        raise ValueError("case must be 'lower' or 'upper'")
    pattern = "^[a-z]" if case == "lower" else "^[A-Z]"
    return (_long_form(df, id_col, columns).where(F.col("value").rlike(pattern))
            .select("column_name", id_col))


def length_filter(df: DataFrame, id_col: str, column: str, length: int) -> DataFrame:
    """Ids of rows whose string (code points) or array has at least ``length`` elements."""
    dtype = df.schema[column].dataType
    size = F.size(column) if isinstance(dtype, T.ArrayType) else F.length(column)
    return df.where(size >= length).select(id_col)
