"""Stored forms of keyed tables that jobs keep current.

``ChangeLog`` keeps, per micro-batch, only the rows of the keys that batch changed; the
current table is the row of each key from its latest batch. Writing a batch replaces
that batch's folder, so replaying a batch after a failure leaves the same contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.session import list_dirs, path_exists


class ChangeLog:
    """A keyed table stored as the changed rows of each micro-batch under ``root``.

    ``root/batch=<id>`` holds the rows a batch changed. Every so often the current table
    is compacted into ``root/base/upto=<id>``; a read then merges the newest complete
    base with only the batches after it, so reads do not slow down as batches pile up.
    """

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Store the rows of the keys changed by one batch (replacing an earlier attempt)."""
        changes.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def batches(self) -> list[int]:
        return self._committed(self.root, "batch=")

    def bases(self) -> list[int]:
        return self._committed(f"{self.root}/base", "upto=")

    def _committed(self, folder: str, prefix: str) -> list[int]:
        return sorted(int(name.split("=", 1)[1]) for name in list_dirs(self.spark, folder)
                      if name.startswith(prefix) and path_exists(self.spark, f"{folder}/{name}/_SUCCESS"))

    def read(self, batches: list[int] | None = None) -> DataFrame | None:
        """Current table: for each key, its row from the latest batch that changed it.

        ``batches`` limits the read to those batches (default: every written batch).
        """
        batches = self.batches() if batches is None else sorted(batches)
        if not batches:
            return None
        bases = [b for b in self.bases() if b in batches]
        upto = bases[-1] if bases else None
        recent = [b for b in batches if upto is None or b > upto]
        parts = []
        if recent:
            log = self.spark.read.option("basePath", self.root).parquet(
                *[f"{self.root}/batch={b}" for b in recent])
            parts.append(log.withColumn("batch", F.col("batch").cast("long")))
        if upto is not None:
            base = self.spark.read.parquet(f"{self.root}/base/upto={upto}")
            parts.append(base.withColumn("batch", F.lit(upto).cast("long")))
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        cols = [c for c in rows.columns if c != "batch"]
        latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("batch")).alias("r")
        return rows.groupBy(self.key).agg(latest).select(*[F.col(f"r.{c}").alias(c) for c in cols])

    def compact(self, upto: int) -> None:
        """Write the current table as of batch ``upto`` as the new base."""
        current = self.read([b for b in self.batches() if b <= upto])
        if current is not None:
            current.write.mode("overwrite").parquet(f"{self.root}/base/upto={upto}")

    def compact_every(self, batch_id: int, every: int) -> None:
        """Compact when ``every`` batches have been written since the newest base."""
        bases = [b for b in self.bases() if b < batch_id]
        since = batch_id - (bases[-1] if bases else -1)
        if every and since >= every:
            self.compact(batch_id)


class Commits:
    """Batch ids committed under ``root``, one empty marker file per batch.

    A job writes all of a batch's outputs first and marks the batch last; readers use
    only marked batches, so a run stopped part-way is redone from scratch.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath, jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def committed(self) -> list[int]:
        jpath, fs = self._fs(self.root)
        if not fs.exists(jpath):
            return []
        return sorted(int(st.getPath().getName()) for st in fs.listStatus(jpath)
                      if st.getPath().getName().isdigit())

    def next_batch(self) -> int:
        done = self.committed()
        return done[-1] + 1 if done else 0

    def commit(self, batch_id: int) -> None:
        jpath, fs = self._fs(f"{self.root}/{batch_id}")
        fs.create(jpath, True).close()
