"""Upserts into Parquet tables without a table format.

A merged table is its last compacted version plus a log of the batches that
came after it. Merging a batch only appends to the log, and a reader takes per
key the first row by a total order. "Keep the first" is commutative and
idempotent, so batches may arrive in any order and any batch may be applied
twice. Stored rows are never deleted or moved: a run that stops at any point
loses nothing, and repeating it repairs what it left half done.

Once the log has grown to half the size of the version below it, both are
compacted into a new version. Each row is thus rewritten a few times over the table's
life, not with every batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumflow.operators.latest import latest_per_key
from forumflow.sources.tables import TableStore


class MergedTable:
    """Table ``name`` of ``store`` with one row per ``key``: the first by ``order``.

    Rows that tie on ``order`` are settled by the greatest row, column by column (nulls
    lowest), so that the pick never depends on arrival order. ``partition_column`` may name a
    column that all versions of a key share (a vote's month); reads restricted to it then
    skip the other partitions.
    """

    def __init__(self, store: TableStore, name: str, key: str | Sequence[str], order: Sequence[Column], partition_column: str | None = None):
        self.store, self.name = store, name
        self.key = [key] if isinstance(key, str) else list(key)
        self.order = list(order)
        self.partition_by = [partition_column] if partition_column else []

    def _first(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.key, [*self.order, *[F.col(f"`{c}`").desc_nulls_last() for c in rows.columns]])

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """``rows`` with each partition's rows together, so that a write makes a few files a partition, not one from every task."""
        return rows.repartition(*self.partition_by) if self.partition_by else rows

    def _log(self) -> str:
        return f"{self.store.path(self.name)}/_log"

    def merge(self, batch: DataFrame) -> None:
        """Upserts ``batch``; the first one is written as the table's first version."""
        rows = self._gathered(self._first(batch))
        if not self.exists():
            self.store.overwrite(rows, self.name, self.partition_by)
            return
        rows.write.mode("append").partitionBy(*self.partition_by).parquet(self._log())
        log = self.store.size(self._log())
        if log and 3 * log >= self.store.size(self.store.path(self.name)):
            self.compact()

    def exists(self) -> bool:
        """Whether any batch has been merged."""
        return bool(self.store.version(self.name) or self.store.size(self._log()))

    def read(self, where: Column | None = None) -> DataFrame:
        """The table; ``where`` restricts it by columns that all versions of a key share."""
        spark, version, log = self.store.spark, self.store.version(self.name), self._log()
        stored = [spark.read.parquet(path) for path, filled in ((version, version), (log, self.store.size(log))) if filled]
        if where is not None:
            stored = [rows.where(where) for rows in stored]
        if len(stored) == 1 and version:
            return stored[0]
        rows = stored[0] if len(stored) == 1 else stored[0].unionByName(stored[1], allowMissingColumns=True)
        return self._first(rows)

    def compact(self) -> None:
        """Writes the table as a new version with one row per key, and registers it in the catalog."""
        self.store.overwrite(self._gathered(self.read()), self.name, self.partition_by)
