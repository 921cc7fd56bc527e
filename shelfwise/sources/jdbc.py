"""Operational databases read over JDBC, in parallel partitions.

The extracts send a parameterised query to a source system. Here the query
becomes a derived table, its parameters are bound as SQL literals, and Spark
splits the read into ``num_partitions`` ranges of a numeric or date column so
that executors read in parallel. Filters Spark adds later are pushed into the
source query where the driver allows.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession


def sql_literal(value) -> str:
    """A SQL literal for a query parameter (strings quoted with doubled quotes)."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "1" if value else "0"
    if isinstance(value, (int, float, Decimal)):
        return str(value)
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP '{value:%Y-%m-%d %H:%M:%S}'"
    if isinstance(value, dt.date):
        return f"DATE '{value:%Y-%m-%d}'"
    return "'" + str(value).replace("'", "''") + "'"


def bind(query: str, params: dict | None) -> str:
    """Replace ``:name`` placeholders with literals, in one pass, so that values are never searched."""
    params = params or {}
    return re.sub(r":(\w+)", lambda m: sql_literal(params[m[1]]) if m[1] in params else m[0], query)


def read_query_partitioned(spark: SparkSession, url: str, query: str, partition_column: str,
                           lower_bound, upper_bound, num_partitions: int, params: dict | None = None,
                           properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Rows of ``query`` read in ``num_partitions`` parallel ranges of ``partition_column``."""
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", f"({bind(query, params)}) extract_query")
              .option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
              .option("upperBound", str(upper_bound)).option("numPartitions", num_partitions)
              .option("fetchsize", fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
