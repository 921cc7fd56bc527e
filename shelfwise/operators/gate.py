"""A gate between staging and the warehouse, where each rule says what its failures mean.

``stop``     nothing of the table loads while any row fails the rule;
``reject``   the row goes to quarantine, with the names of all rules that it fails;
``default``  the row loads with the rule's default values;
``mark``     the row loads as it is.

All rules are judged on every row in one pass, each for itself, before anything is
written. Loaded rows keep the names of the rules they fail in ``failed_rules``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.lookups import lookup
from shelfwise.sinks.warehouse import Warehouse

STOP, REJECT, DEFAULT, MARK = POLICIES = ("stop", "reject", "default", "mark")
#: Buckets over which rows with a NULL key are spread in a lookup.
NULL_SPREAD = 64


@dataclass(frozen=True)
class Rule:
    """A check of one row: ``passes``, where NULL passes, or a ``key`` that must be among the values of ``known``."""

    name: str
    policy: str
    passes: Column | None = None
    key: Column | None = None
    known: DataFrame | None = None  # one column; repeated values are fine
    optional: bool = False  # whether a NULL key passes
    defaults: dict[str, Column] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.policy not in POLICIES or (self.passes is None) == (self.known is None):
            raise ValueError(f"rule {self.name} needs a policy of {POLICIES}, and either a check or known values")


def judge(rows: DataFrame, rules: list[Rule], spread_by: str) -> DataFrame:
    """``rows`` with ``failed_rules``, the names of the rules that each fails, in rule order.

    Rows whose key is NULL are dealt by ``spread_by``, not to one task.
    """
    failures, columns = [], rows.columns
    for i, rule in enumerate(rules):
        if rule.known is None:
            failed = ~F.coalesce(rule.passes, F.lit(True))
        else:
            known = rule.known.toDF("__value").distinct().withColumn(f"__known{i}", F.lit(True))
            rows = lookup(rows, known, rule.key, "__value", [f"__known{i}"], null_spread=NULL_SPREAD, spread_by=spread_by)
            failed = F.col(f"__known{i}").isNull() & ~(rule.key.isNull() & F.lit(rule.optional))
        failures.append(F.when(failed, rule.name))
    return rows.withColumn("failed_rules", F.array_compact(F.array(*failures))).select(*columns, "failed_rules")


def load_through_gate(wh: Warehouse, table: str, staged: DataFrame, rules: list[Rule], batch: str, spread_by: str) -> DataFrame:
    """Load ``staged`` into ``<table>_checked`` and ``<table>_quarantine`` as ``rules`` allow.

    Returns one row per rule: table_name, rule, policy, failing_rows and the table's loaded_rows.
    """
    fails = lambda *policies: F.arrays_overlap("failed_rules", F.array(*[F.lit(r.name) for r in rules if r.policy in policies]).cast("array<string>"))
    judged = judge(staged, rules, spread_by).persist()
    try:
        *failing, fit = judged.agg(*[F.count_if(F.array_contains("failed_rules", r.name)) for r in rules], F.count_if(~fails(REJECT))).first()
        stopped = any(n for n, rule in zip(failing, rules) if rule.policy == STOP)
        wh.write(judged.where(fails(STOP, REJECT)), f"{table}_quarantine", batch)
        if not stopped:
            loaded = judged.where(~fails(REJECT))
            for rule in rules:
                for column, value in rule.defaults.items():
                    kept = F.col(column) if column in loaded.columns else F.lit(None)
                    loaded = loaded.withColumn(column, F.when(F.array_contains("failed_rules", rule.name), value).otherwise(kept))
            wh.write(loaded, f"{table}_checked", batch)
    finally:
        judged.unpersist()
    report = [(table, rule.name, rule.policy, n, 0 if stopped else fit) for rule, n in zip(rules, failing)]
    return wh.spark.createDataFrame(report, "table_name string, rule string, policy string, failing_rows bigint, loaded_rows bigint")
