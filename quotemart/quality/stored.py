"""Audit stored marts for rows that fail checks, and diff two versions of the report."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from quotemart.functions.clock import to_utc
from quotemart.functions.rows import true_condition_names
from quotemart.operators.frames import full_outer_join_as_structs, union_all
from quotemart.operators.models import MARTS
from quotemart.quality.checks import ERROR, RowRule, list_rule_failures
from quotemart.quality.suite import build_full_suite
from quotemart.schemas import BAR_KEY, LOADED_AT
from quotemart.sources.inputs import literal_rows
from quotemart.sources.scratch import materialize
from quotemart.sources.tables import Schema

# Excluded from diffs: these change with every new session and would flag every row as changed.
RECENCY_COLUMNS = ("is_latest_session", "days_from_latest")
RELATIVE_TOLERANCE = 1e-6

_LABEL_COLUMNS = ("relation", "check_name", "severity")
_DETAIL_COLUMNS = ("close_price", "price_fact_close", LOADED_AT)


@dataclass(frozen=True)
class AuditResult:
    """Audit violations, one row per check, ticker and session. Only errors fail the audit."""

    violations: DataFrame

    @property
    def passed(self) -> bool:
        return self.violations.where(col("severity") == ERROR).isEmpty()


def audit_marts(marts: Schema, today: date | None = None) -> AuditResult:
    """Run every check on the four stored marts, without modifying them or reading raw tables.

    This catches problems that a rebuild would hide, such as a correction that the merge missed.
    """
    relations = {name: marts.table(name).read() for name in MARTS}
    checks = [
        check
        for check in build_full_suite(today or to_utc().date())
        if check.relation in relations
    ]
    rules = [check for check in checks if isinstance(check, RowRule)]
    severities = literal_rows(
        marts.spark,
        [(rule.relation, rule.name, rule.severity) for rule in rules],
        ", ".join(f"{name} string" for name in _LABEL_COLUMNS),
    )
    rule_violations = (
        list_rule_failures(rules, relations, (*BAR_KEY, *_DETAIL_COLUMNS))
        .withColumnRenamed("rule", "check_name")
        .join(broadcast(severities), ["relation", "check_name"])
    )
    other_violations = (
        check.failing_rows(relations).select(*check.labels(), "*")
        for check in checks
        if not isinstance(check, RowRule)
    )
    violations = (
        union_all([rule_violations, *other_violations])
        .withColumnRenamed("close_from_daily_prices", "price_fact_close")
        .groupBy(*_LABEL_COLUMNS, *BAR_KEY)
        .agg(F.max(struct(*_DETAIL_COLUMNS)).alias("row"))
        .select(*_LABEL_COLUMNS, *BAR_KEY, "row.*")
    )
    return AuditResult(materialize(violations, "violations"))


def diff_reports(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the sessions added, removed or changed between two reports, and the changed columns."""

    def column_differs(name: str, dtype: str) -> Column:
        before = col("old")[name]
        after = col("new")[name]
        not_equal = ~before.eqNullSafe(after)
        if dtype != "double":
            return not_equal
        scale = greatest(lit(1.0), F.abs(before), F.abs(after))
        return coalesce(F.abs(before - after) > RELATIVE_TOLERANCE * scale, not_equal)

    compared_dtypes = {
        name: dtype
        for name, dtype in new_df.dtypes
        if name not in (*BAR_KEY, *RECENCY_COLUMNS)
    }
    changed_columns = true_condition_names(
        {name: column_differs(name, dtype) for name, dtype in compared_dtypes.items()}
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    columns = (*BAR_KEY, *compared_dtypes)
    return (
        full_outer_join_as_structs(
            {"old": old_df.select(*columns), "new": new_df.select(*columns)}, BAR_KEY
        )
        .select(
            *BAR_KEY,
            change_type.alias("change"),
            when(change_type == "changed", array_join(changed_columns, ",")).alias(
                "changed_columns"
            ),
            col("old.close_price").alias("old_close"),
            col("new.close_price").alias("new_close"),
            col("old.trend_label").alias("old_trend_label"),
            col("new.trend_label").alias("new_trend_label"),
        )
        .where(~col("changed_columns").eqNullSafe(""))
    )
