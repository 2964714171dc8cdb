"""Incremental jobs equal their batch counterparts, whatever the arrival order and
however often they are stopped and restarted."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import SF, assert_same_rows
from landlens.operators.records import latest_versions, master_schema, preprocess_sales
from landlens.sources.tables import read_table, schema_of
from landlens.streaming.jobs import sale_records_upsert, stream_source


def _split(table: str, order: str, parts: int, reverse: bool = False) -> tuple[str, list[pa.Table]]:
    """The rows of ``table`` in ``order``, cut into ``parts`` deliveries."""
    rows = pq.read_table(os.path.join(SF, f"{table}.parquet"))
    rows = rows.sort_by([(order, "descending" if reverse else "ascending")])
    size = -(-rows.num_rows // parts)
    return tempfile.mkdtemp(prefix="deliveries-"), [rows.slice(i, size) for i in range(0, rows.num_rows, size)]


def _deliver(folder: str, frames, start: int) -> None:
    for i, frame in enumerate(frames):
        pq.write_table(frame, os.path.join(folder, f"part-{start + i:04d}.parquet"))


def _expected_records(spark):
    schema = master_schema(read_table(spark, SF, "master_column"))
    return preprocess_sales(latest_versions(read_table(spark, SF, "land_sale"), versions_col=None),
                            schema, cast=True), schema


@pytest.mark.parametrize("reverse", [False, True])
def test_sale_records_stream_survives_restarts(spark, reverse):
    expected, schema = _expected_records(spark)
    folder, frames = _split("land_sale", "ingested_at", 6, reverse)
    root = tempfile.mkdtemp(prefix="records-")
    checkpoint = os.path.join(root, "_checkpoint")
    # First run sees half of the deliveries, the second run the rest, a third run nothing new.
    _deliver(folder, frames[:3], 0)
    source = stream_source(spark, folder, schema_of("land_sale"), max_files_per_trigger=1)
    sale_records_upsert(spark, source, root, schema, checkpoint)
    _deliver(folder, frames[3:], 3)
    source = stream_source(spark, folder, schema_of("land_sale"), max_files_per_trigger=2)
    log = sale_records_upsert(spark, source, root, schema, checkpoint)
    batches = log.batches()
    assert len(batches) >= 4
    got = log.read()
    assert got.columns == expected.columns
    assert_same_rows(got, expected.toPandas())
    source = stream_source(spark, folder, schema_of("land_sale"))
    again = sale_records_upsert(spark, source, root, schema, checkpoint)
    assert again.batches() == batches


def test_replayed_batch_rewrites_the_same_change_set(spark):
    expected, schema = _expected_records(spark)
    folder, frames = _split("land_sale", "ingested_at", 2)
    _deliver(folder, frames, 0)
    root = tempfile.mkdtemp(prefix="records-")
    checkpoint = os.path.join(root, "_checkpoint")
    source = stream_source(spark, folder, schema_of("land_sale"), max_files_per_trigger=1)
    log = sale_records_upsert(spark, source, root, schema, checkpoint)
    last = log.batches()[-1]
    # Forget that the last batch finished, as after a stop between writing and committing.
    for name in (str(last), f".{last}.crc"):
        path = os.path.join(checkpoint, "commits", name)
        if os.path.exists(path):
            os.remove(path)
    source = stream_source(spark, folder, schema_of("land_sale"), max_files_per_trigger=1)
    log = sale_records_upsert(spark, source, root, schema, checkpoint)
    assert log.batches()[-1] == last
    assert_same_rows(log.read(), expected.toPandas())


def test_compaction_keeps_the_table(spark):
    expected, schema = _expected_records(spark)
    folder, frames = _split("land_sale", "ingested_at", 7, reverse=True)
    root = tempfile.mkdtemp(prefix="records-")
    checkpoint = os.path.join(root, "_checkpoint")
    _deliver(folder, frames[:4], 0)
    source = stream_source(spark, folder, schema_of("land_sale"), max_files_per_trigger=1)
    sale_records_upsert(spark, source, root, schema, checkpoint, compact_every=2)
    _deliver(folder, frames[4:], 4)
    source = stream_source(spark, folder, schema_of("land_sale"), max_files_per_trigger=1)
    log = sale_records_upsert(spark, source, root, schema, checkpoint, compact_every=2)
    assert len(log.bases()) >= 3
    assert_same_rows(log.read(), expected.toPandas())
    # Reading as of an earlier batch ignores the bases written after it.
    first = log.read([0])
    assert first.count() == spark.read.parquet(os.path.join(root, "records", "batch=0")).count()
