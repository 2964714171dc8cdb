"""Publish frames to named tables behind gates and report what happened."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()), T.StructField("table_name", T.StringType()),
    T.StructField("written", T.BooleanType()), T.StructField("row_count", T.LongType()),
    T.StructField("column_count", T.IntegerType()),
])

Gate = bool | Callable[[DataFrame], bool]


def filled(column: str) -> Callable[[DataFrame], bool]:
    """Gate: at least one row and no NULL in ``column`` (one aggregation pass)."""
    def gate(df: DataFrame) -> bool:
        rows, values = df.agg(F.count(F.lit(1)), F.count(column)).first()
        return rows > 0 and rows == values
    return gate


def parquet_writer(root: str, mode: str = "overwrite") -> Callable[[DataFrame, str], None]:
    """Writer that stores each frame as Parquet under ``root/<name>``."""
    def write(df: DataFrame, name: str) -> None:
        df.write.mode(mode).parquet(f"{root.rstrip('/')}/{name}")
    return write


def table_writer(mode: str = "overwrite") -> Callable[[DataFrame, str], None]:
    """Writer that saves each frame as a catalog table."""
    def write(df: DataFrame, name: str) -> None:
        df.write.mode(mode).saveAsTable(name)
    return write


def jdbc_writer(url: str, properties: dict[str, str], mode: str = "overwrite") -> Callable[[DataFrame, str], None]:
    """Writer that stores each frame as a table of a database."""
    def write(df: DataFrame, name: str) -> None:
        df.write.jdbc(url, name, mode=mode, properties=properties)
    return write


def gated_publish(spark: SparkSession, frames: Sequence[DataFrame] | DataFrame,
                  names: Sequence[str] | str, gates: Sequence[Gate] | Gate | None,
                  writer: Callable[[DataFrame, str], None]) -> DataFrame:
    """Write frame i to table i when gate i holds; return a manifest, one row per frame.

    A single frame, name or gate may be passed bare. Unequal numbers of frames and
    names raise before anything is written. A gate is a boolean (any truthy ``bool``-like
    value) or a function of the frame. Frames beyond the last gate are not written.
    All gates are evaluated before the first write. Writes are not atomic across tables.
    """
    if isinstance(frames, DataFrame):
        frames = [frames]
    if isinstance(names, str):
        names = [names]
    if gates is None:
        gates = []
    elif not isinstance(gates, (list, tuple)):
        gates = [gates]
    if len(frames) != len(names):
        raise ValueError(f"unequal number of frames and names: {len(frames)} and {len(names)}")
    passed = [bool(gate(df) if callable(gate) else gate) for df, gate in zip(frames, gates)]
    passed += [False] * (len(frames) - len(passed))
    manifest = []
    for i, (df, name, written) in enumerate(zip(frames, names, passed)):
        if written:
            writer(df, name)
        manifest.append((i + 1, name, written, df.count(), len(df.columns)))
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)
