"""Ids that a fact table holds, in buckets, so that a load finds known ones without shuffling past loads.

Each load's ids are appended to one bucketed table, by the load itself or, with
``catch_up``, by the next load that needs them. A batch that is dealt into the same
buckets joins it in place: the work of a load follows its own size plus one read of a
single column, sorted and pruned. Rows carry the attempt that wrote them. An attempt
counts once it and its batch of facts are committed, so a load that stops in between
leaves nothing behind, and a rerun of a batch doesn't meet its own ids.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sinks.warehouse import Warehouse

#: Buckets of a new table. More suit larger loads; a table keeps the number it began with.
BUCKETS = 64


class LoadedIds:
    def __init__(self, wh: Warehouse, fact_table: str, key: str, buckets: int = BUCKETS):
        self.wh, self.fact_table, self.key = wh, fact_table, key
        self.table, self.path = f"{fact_table}_ids", f"{wh.root}/{fact_table}_ids"
        noted = [int(b["note"]) for b in wh.batches(self.table)]
        self.buckets = noted[0] if noted else buckets
        self.name = f"loaded_ids_{zlib.crc32(self.path.encode()):08x}"

    def _ensure(self) -> None:
        """Name the bucketed folder in this session's catalog."""
        self.wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({self.key} STRING, attempt STRING) USING parquet "
                          f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION '{self.path}'")

    def add(self, ids: DataFrame, batch: str) -> None:
        """Append the ids of a batch; they count once its facts are committed."""
        self._ensure()
        attempt = uuid.uuid4().hex
        rows = ids.select(F.col(self.key), F.lit(attempt).alias("attempt")).repartition(self.buckets, self.key)
        rows.write.insertInto(self.name)
        self.wh.commit(self.table, batch, attempt, None, str(self.buckets))

    def catch_up(self, batch: str) -> None:
        """Add the ids of committed batches other than ``batch`` whose facts are newer than the ids kept for them."""
        kept = {b["batch_id"]: b["committed_at"] for b in self.wh.batches(self.table)}
        for facts in self.wh.batches(self.fact_table):
            name = facts["batch_id"]
            if name != batch and (name not in kept or kept[name] < facts["committed_at"]):
                self.add(self.wh.read_batch(self.fact_table, name).select(self.key), name)

    def without_loaded(self, rows: DataFrame, batch: str) -> DataFrame:
        """``rows`` without those whose id a batch other than ``batch`` has loaded."""
        facts = {b["batch_id"] for b in self.wh.batches(self.fact_table)} - {batch}
        attempts = {b["batch_id"]: b["path"] for b in self.wh.batches(self.table) if b["batch_id"] in facts}
        if attempts:
            self._ensure()
            known = self.wh.spark.table(self.name).where(F.col("attempt").isin(list(attempts.values()))).select(self.key)
            rows = rows.repartition(self.buckets, self.key).join(known, self.key, "left_anti")
        return rows
