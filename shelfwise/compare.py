"""Comparing a Spark result with rows computed elsewhere (DuckDB SQL, a brute-force version).

Rows are compared as multisets (or in order, when order is part of the result)
after normalising values: decimals and floats to a tolerance, timestamps and
dates to Python values.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def duckdb_rows(sql: str, tables_dir: str, tables: list[str] | None = None) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each Parquet table of ``tables_dir`` as a view named after it."""
    import duckdb
    from pathlib import Path
    con = duckdb.connect()
    for p in sorted(Path(tables_dir).glob("*.parquet")):
        if tables is None or p.stem in tables:
            con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def differences(spark_df: DataFrame, expected: list[tuple], expected_cols: list[str], ordered: bool = False,
                limit: int = 5) -> list[str]:
    """Human-readable differences between a Spark result and expected rows (empty when equal)."""
    problems = []
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in expected_cols]:
        problems.append(f"columns differ: {spark_df.columns} vs {expected_cols}")
        return problems
    got = normalise(spark_df.collect())
    want = normalise(expected)
    if ordered:
        if got != want:
            problems.append(f"ordered rows differ: {len(got)} vs {len(want)}")
            for i, (a, b) in enumerate(zip(got, want)):
                if a != b:
                    problems.append(f"row {i}: {a} != {b}")
                    break
        return problems
    g, w = Counter(got), Counter(want)
    extra, missing = g - w, w - g
    if extra or missing:
        problems.append(f"{sum(extra.values())} unexpected and {sum(missing.values())} missing rows "
                        f"(got {len(got)}, want {len(want)})")
        problems += [f"unexpected: {r}" for r in list(extra)[:limit]]
        problems += [f"missing: {r}" for r in list(missing)[:limit]]
    return problems
