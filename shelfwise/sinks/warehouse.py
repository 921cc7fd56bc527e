"""Warehouse tables on Parquet with batch-level commits.

Parquet has no transactions, so every write of a batch goes to its own attempt
folder and becomes visible only when a commit row for it is appended to the
``_commits`` table. Readers see, per (table, batch), the latest committed attempt:

* a rerun of a batch (same batch id) writes a new attempt and, once committed,
  replaces the earlier one, so reruns never duplicate rows;
* a write that fails before its commit stays invisible, so a load can be rerun
  from scratch after a failure and give the same result.

A table is read either whole (every committed batch: staging, facts, logs) or
as its latest snapshot (dimensions, watermark state).
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from shelfwise.functions.dates import literal
from shelfwise.operators.keys import release_held

COMMIT_SCHEMA = ("table_name string, batch_id string, path string, row_count bigint, "
                 "note string, committed_at timestamp_ntz, row_schema string")


def batch_id(as_of: dt.datetime | dt.date | str) -> str:
    """A path-safe batch id that sorts in time order, e.g. ``20240401T030000``."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if not isinstance(as_of, dt.datetime):
        as_of = dt.datetime(as_of.year, as_of.month, as_of.day)
    return as_of.strftime("%Y%m%dT%H%M%S")


class Warehouse:
    """Tables of one warehouse under a root folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str, fresh: bool = False):
        """``fresh`` marks a root this process has just created, whose commit log is empty."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list[dict] | None = [] if fresh else None
        self._lock = threading.Lock()

    # -- writing -------------------------------------------------------------
    def write(self, df: DataFrame, table: str, batch: str, partition_by: list[str] | None = None,
              count: bool = True, note: str | None = None, max_of: str | None = None) -> int | None:
        """Write ``df`` as batch ``batch`` of ``table`` and commit it; returns the row count.

        The count (and, with ``max_of``, the greatest value of that column, kept as
        the commit's note) come from an observation on the write itself, not a second scan.
        """
        path = f"{self.root}/{table}/batch={batch}/attempt={uuid.uuid4().hex[:12]}"
        obs = Observation(f"w{uuid.uuid4().hex[:8]}")
        metrics = [F.count(F.lit(1)).alias("rows")] + ([F.max(max_of).alias("mx")] if max_of else [])
        out = df.observe(obs, *metrics) if (count or max_of) else df
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        release_held()
        # A plan found to be empty while it runs may drop the observation with its rows.
        rows = int(obs.get.get("rows", 0)) if (count or max_of) else None
        if max_of and note is None:
            note = str(obs.get.get("mx") or 0)
        self.commit(table, batch, path, rows, note, df.schema.json())
        return rows

    def commit(self, table: str, batch: str, path: str, rows: int | None, note: str | None = None,
               row_schema: str | None = None) -> None:
        row = (table, batch, path, rows, note, dt.datetime.now(), row_schema)
        types = ["string", "string", "string", "bigint", "string", "timestamp_ntz", "string"]
        names = ["table_name", "batch_id", "path", "row_count", "note", "committed_at", "row_schema"]
        # Literals keep the one-row commit entirely in the JVM (no Python rows to convert).
        entry = self.spark.range(1).select(*[literal(v, t).alias(n) for v, t, n in zip(row, types, names)])
        # Each commit is its own folder, so concurrent jobs never share a write location.
        entry.write.parquet(f"{self.root}/_commits/{uuid.uuid4().hex}")
        with self._lock:
            self._load_log().append(dict(zip(names, row)))

    # -- reading -------------------------------------------------------------
    def commits(self, table: str | None = None) -> DataFrame | None:
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits/*")
        except AnalysisException:
            return None
        return log if table is None else log.where(F.col("table_name") == table)

    def _load_log(self) -> list[dict]:
        """The commit log, read once (one row per commit); this process is the only writer."""
        if self._log is None:
            log = self.commits()
            self._log = [] if log is None else [r.asDict() for r in log.collect()]
        return self._log

    def batches(self, table: str) -> list[dict]:
        """The latest commit of each batch of ``table``, oldest batch first."""
        latest: dict[str, dict] = {}
        for c in sorted((c for c in self._load_log() if c["table_name"] == table), key=lambda c: c["committed_at"]):
            latest[c["batch_id"]] = c
        return [latest[b] for b in sorted(latest)]

    def read(self, table: str, latest_only: bool = False, before: str | None = None,
             keep_batch: bool = False, excluding: str | None = None) -> DataFrame | None:
        """Committed rows of ``table``: all batches, or only the latest (optionally before a batch, or without one).

        With ``keep_batch`` the rows carry their ``batch`` id. None means that no
        such batch was ever written; batches without rows give an empty table.
        """
        batches = self.batches(table)
        if before is not None:
            batches = [b for b in batches if b["batch_id"] < before]
        batches = [b for b in batches if b["batch_id"] != excluding]
        if not batches:
            return None
        if latest_only:
            batches = batches[-1:]
        # A batch that wrote no rows may have left no Parquet file to read.
        last = batches[-1]
        batches = [b for b in batches if b["row_count"] != 0]
        if not batches:
            empty = self._empty(last)
            return empty.withColumn("batch", F.lit(last["batch_id"])) if keep_batch else empty
        base = f"{self.root}/{table}"
        df = self.spark.read.option("basePath", base).parquet(*[b["path"] for b in batches])
        return df.drop("attempt") if keep_batch else df.drop("batch", "attempt")

    def read_replacing(self, table: str, partition_col: str) -> DataFrame | None:
        """Rows of a table whose batches replace partitions: per ``partition_col`` value, the latest batch's rows.

        The partition values are days, so the per-value table is small and broadcast.
        """
        loaded = self.read(table, keep_batch=True)
        if loaded is None:
            return None
        loaded = loaded.withColumn("batch", F.col("batch").cast("string"))
        latest = loaded.groupBy(partition_col).agg(F.max("batch").alias("batch"))
        return loaded.join(F.broadcast(latest), [partition_col, "batch"]).drop("batch")

    def read_batch(self, table: str, batch: str) -> DataFrame | None:
        found = [b for b in self.batches(table) if b["batch_id"] == batch]
        if not found:
            return None
        if found[0]["row_count"] == 0:
            return self._empty(found[0])
        return self.spark.read.option("basePath", f"{self.root}/{table}").parquet(found[0]["path"]).drop("batch", "attempt")

    def _empty(self, commit: dict) -> DataFrame:
        return self.spark.createDataFrame([], StructType.fromJson(json.loads(commit["row_schema"])))

    def noted_max(self, table: str, before: str | None = None) -> int | None:
        """The greatest key recorded by the latest snapshot write before ``before``, when recorded."""
        info = self.latest_batch_info(table, before)
        if info is None:
            return 0
        return int(info["note"]) if info.get("note") not in (None, "") else None

    def greatest_noted(self, table: str, excluding: str | None = None) -> int:
        """The greatest key that the writes of all batches of ``table`` but ``excluding`` recorded, 0 without any."""
        return max([0, *(int(b["note"] or 0) for b in self.batches(table) if b["batch_id"] != excluding)])

    def latest_batch_info(self, table: str, before: str | None = None) -> dict | None:
        batches = [b for b in self.batches(table) if before is None or b["batch_id"] < before]
        return batches[-1] if batches else None
