"""Per-micro-batch outputs that stay correct when a batch is replayed.

A ``foreachBatch`` writer may run the same batch id twice (after a failure
between writing and committing).  Each run writes a new attempt folder under
``batch=<id>``; Spark's committer marks a finished attempt with ``_SUCCESS``.
Readers take exactly one finished attempt per batch id, so a replay neither
loses nor doubles rows, and nothing is ever deleted.

With ``snapshot_every``, every so many batches the writer stores a batch that
stands for all before it, and readers start from the newest of these.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from squall.sources.staging import _fs, is_complete


class BatchLog:
    def __init__(self, spark: SparkSession, root: str, snapshot_every: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshot_every = snapshot_every

    def is_snapshot(self, batch_id: int) -> bool:
        return bool(self.snapshot_every) and batch_id > 0 and batch_id % self.snapshot_every == 0

    def _folder(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id:012d}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.parquet(f"{self._folder(batch_id)}/attempt-{uuid.uuid4().hex}")

    def _finished(self, batch_id: int) -> str | None:
        """The folder of one finished attempt of a batch."""
        folder = self._folder(batch_id)
        fs, jpath = _fs(self.spark, folder)
        if not fs.exists(jpath):
            return None
        attempts = sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())
        return next((f"{folder}/{a}" for a in attempts if is_complete(self.spark, f"{folder}/{a}")), None)

    def _newest_first(self, before: int | None = None) -> Iterator[tuple[int, str]]:
        """Finished batches (those below ``before`` if given); a batch's folder is opened only when it is asked for."""
        fs, jpath = _fs(self.spark, self.root)
        names = [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []
        ids = [int(n.removeprefix("batch=")) for n in names if n.startswith("batch=")]
        for batch_id in sorted(ids, reverse=True):
            if before is None or batch_id < before:
                path = self._finished(batch_id)
                if path:
                    yield batch_id, path

    def read(self, before: int | None = None) -> DataFrame | None:
        """All finished batches (those below ``before`` if given) from the newest snapshot on, one attempt each."""
        paths = []
        for batch_id, path in self._newest_first(before):
            paths.append(path)
            if self.is_snapshot(batch_id):
                break
        return self.spark.read.parquet(*paths) if paths else None

    def latest(self) -> DataFrame | None:
        """The newest finished batch."""
        newest = next(self._newest_first(), None)
        return self.spark.read.parquet(newest[1]) if newest else None

    def batch(self, batch_id: int, schema: str) -> DataFrame:
        """One batch, found without listing the others."""
        path = self._finished(batch_id)
        if path is None:
            raise FileNotFoundError(f"no finished batch {batch_id} in {self.root}")
        return self.spark.read.schema(schema).parquet(path)
