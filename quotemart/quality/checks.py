"""Data quality check types and batched check execution.

A check is a query for violating rows, and passes if there are none. Failure counting is batched:
all row rules of a relation share a single scan, as do the checks that are composed of row rules.
Relations that project their columns from the same source rows share that scan too.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    trunc,
    when,
    xxhash64,
)

from quotemart.functions.rows import any_of, true_condition_names
from quotemart.operators.frames import union_with_tag, union_all
from quotemart.schemas import BAR_KEY
from quotemart.sources.scratch import materialize

ERROR, WARN, PASS = "error", "warn", "pass"

NOT_NULL = "not_null:"

Relations = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """A constraint on a relation. Errors block publishing; warnings are only reported."""

    relation: str
    name: str
    severity: str = field(default=ERROR, kw_only=True)

    @abstractmethod
    def violations(self, relations: Relations) -> DataFrame:
        """Return one row per violation."""

    def failing_rows(self, relations: Relations) -> DataFrame:
        """Return the rows of the relation that cause the violations."""
        return self.violations(relations)

    def row_rules(self) -> Sequence[RowRule | Precheck]:
        """Return the rules whose failures sum to this check's, or none if it needs its own query."""
        return ()

    def labels(self) -> list[Column]:
        return [
            lit(self.relation).alias("relation"),
            lit(self.name).alias("check_name"),
            lit(self.severity).alias("severity"),
        ]


@dataclass(frozen=True)
class RowRule(Check):
    """A row-level check. Rows matching ``where`` fail if ``holds`` is false; null passes.

    ``holds`` is a SQL predicate, or a function of the relation for rules that need a subquery on it.
    """

    holds: str | Callable[[DataFrame], Column]
    where: str = "true"

    def fails(self, df: DataFrame) -> Column:
        if callable(self.holds):
            return expr(self.where) & ~self.holds(df)
        return expr(f"({self.where}) AND NOT ({self.holds})")

    def violations(self, relations: Relations) -> DataFrame:
        df = relations[self.relation]
        return df.where(self.fails(df))

    def row_rules(self) -> Sequence[RowRule]:
        return (self,)


@dataclass(frozen=True)
class UniqueKeyCheck(Check):
    """Check for duplicate keys. Nulls are ignored in single-column keys but count in composite keys.

    ``wide`` keys are hashed first, and the full keys are only shuffled if any hash is duplicated.
    """

    columns: tuple[str, ...]
    wide: bool = False

    def violations(self, relations: Relations) -> DataFrame:
        df = relations[self.relation]
        if len(self.columns) == 1:
            df = df.where(isnotnull(self.columns[0]))
        if self.wide:
            duplicate_hashes = (
                df.groupBy(xxhash64(*self.columns)).count().where("count > 1")
            )
            df = df.where(lit(not duplicate_hashes.isEmpty()))
        counts = df.groupBy(*self.columns).agg(F.count("*").alias("occurrences"))
        return counts.where(col("occurrences") > 1)

    def failing_rows(self, relations: Relations) -> DataFrame:
        key = struct(*self.columns)
        duplicate_keys = _materialize_violations(self.violations(relations)).select(
            key.alias("_repeated")
        )
        return relations[self.relation].join(
            duplicate_keys, key == col("_repeated"), "left_semi"
        )


@dataclass(frozen=True)
class AcceptedValuesCheck(Check):
    """Check that every non-null value of a column exactly matches an accepted value."""

    column: str
    values: tuple[str, ...]

    def violations(self, relations: Relations) -> DataFrame:
        by_value = self.failing_rows(relations).groupBy(col(self.column).alias("value"))
        return by_value.agg(F.count("*").alias("occurrences"))

    def failing_rows(self, relations: Relations) -> DataFrame:
        return self.as_rule().violations(relations)

    def as_rule(self) -> RowRule:
        """Convert to a row rule, which reports one failure per row instead of per value."""
        is_accepted = col(self.column).isin(*self.values)
        return RowRule(
            self.relation, self.name, lambda _: is_accepted, severity=self.severity
        )


@dataclass(frozen=True)
class ForeignKeyCheck(Check):
    """Check that every non-null value of a column exists in the parent's column of the same name."""

    column: str
    parent: str

    def violations(self, relations: Relations) -> DataFrame:
        child_df = relations[self.relation].where(isnotnull(self.column))
        return child_df.join(
            relations[self.parent].select(self.column), self.column, "left_anti"
        )


@dataclass(frozen=True)
class CrossCheck(Check):
    """A custom query for violating sessions that can span multiple relations.

    If the query is just a union of row rule failures, pass those rules as ``parts`` to avoid
    extra scans.
    """

    query: Callable[[Relations], DataFrame]
    parts: tuple[RowRule, ...] = ()

    def row_rules(self) -> Sequence[RowRule]:
        return self.parts

    def violations(self, relations: Relations) -> DataFrame:
        return self.query(relations)

    def failing_rows(self, relations: Relations) -> DataFrame:
        sessions = _materialize_violations(self.query(relations))
        matched_df = relations[self.relation].join(sessions, list(BAR_KEY), "left_semi")
        return sessions.join(matched_df, list(BAR_KEY), "left")


@dataclass(frozen=True)
class Precheck(Check):
    """A proxy for ``check`` in the shared row rule scan. Counts one failure if ``check`` has any.

    ``per_month`` holds aliased SQL aggregates per ticker and month, and ``fails`` is a SQL
    aggregate predicate over those. Best suited to relations clustered by ticker and month.
    """

    check: Check
    per_month: tuple[str, ...]
    fails: str

    def row_rules(self) -> Sequence[Precheck]:
        return (self,)

    def violations(self, relations: Relations) -> DataFrame:
        return self.check.violations(relations)


def _materialize_violations(violations: DataFrame) -> DataFrame:
    """Materialize violations so Spark knows their small size and can avoid shuffling a full relation."""
    return materialize(violations, "violations")


def not_null(relation: str, *columns: str) -> list[RowRule]:
    """Build one not-null rule per column. Empty strings pass."""
    return [
        RowRule(relation, NOT_NULL + name, f"`{name}` IS NOT NULL") for name in columns
    ]


def unique(relation: str, *columns: str, wide: bool = False) -> UniqueKeyCheck:
    """Build a check that the columns form a unique key of the relation."""
    return UniqueKeyCheck(relation, f"unique:{','.join(columns)}", columns, wide)


def accepted_values(
    relation: str, column: str, values: Iterable[str], severity: str = ERROR
) -> AcceptedValuesCheck:
    """Build a check that a column contains only the given values."""
    return AcceptedValuesCheck(
        relation, f"accepted:{column}", column, tuple(values), severity=severity
    )


def make_precheck(
    check: Check, monthly_aggs: Iterable[str], failure_condition: str
) -> Precheck:
    """Build a precheck with the same relation, name and severity as ``check``."""
    monthly_aggs = tuple(monthly_aggs)
    return Precheck(
        check.relation,
        check.name,
        check,
        monthly_aggs,
        failure_condition,
        severity=check.severity,
    )


def _group_by_relation(
    rules: Iterable[RowRule | Precheck],
) -> dict[str, list[RowRule | Precheck]]:
    grouped: dict[str, list[RowRule | Precheck]] = {}
    for rule in rules:
        grouped.setdefault(rule.relation, []).append(rule)
    return grouped


def _failure_counts(
    df: DataFrame, rules: Sequence[RowRule | Precheck]
) -> tuple[DataFrame, list[Column]]:
    """Return the DataFrame to aggregate and one failure count expression per rule.

    If any rule is a precheck, the DataFrame is pre-aggregated by ticker and month.
    """
    if not any(isinstance(rule, Precheck) for rule in rules):
        return df, [count_if(rule.fails(df)) for rule in rules]
    monthly_aggs, counts = [], []
    for index, rule in enumerate(rules):
        if isinstance(rule, Precheck):
            monthly_aggs += map(expr, rule.per_month)
            counts.append(expr(f"if({rule.fails}, 1L, 0L)"))
        else:
            monthly_aggs.append(count_if(rule.fails(df)).alias(f"failures_{index}"))
            counts.append(expr(f"coalesce(sum(failures_{index}), 0L)"))
    return df.groupBy("ticker", trunc("trade_date", "month")).agg(*monthly_aggs), counts


def count_rule_failures(
    checks: Iterable[Check], relations: Relations, with_scope: bool = False
) -> DataFrame:
    """Count the ``failures`` of each row rule, labeled by its check, in one scan per relation.

    ``with_scope`` adds a ``rows_in_scope`` column.
    """
    check_by_rule = {rule: check for check in checks for rule in check.row_rules()}

    def build_count_subquery(
        df: DataFrame, relation_rules: list[RowRule | Precheck]
    ) -> Column:
        df, counts = _failure_counts(df, relation_rules)
        rule_counts = [
            struct(
                *check_by_rule[rule].labels(),
                *(
                    [expr(f"count_if({rule.where}) AS rows_in_scope")]
                    if with_scope
                    else []
                ),
                count.alias("failures"),
            )
            for rule, count in zip(relation_rules, counts)
        ]
        if not with_scope and all(
            rule.name.startswith(NOT_NULL) for rule in relation_rules
        ):
            # With this filter pushed down, Parquet statistics validate a raw log without reading rows.
            df = df.where(any_of(rule.fails(df) for rule in relation_rules))
        return df.agg(array(*rule_counts).alias("tallies")).scalar()

    # Spark merges scalar subqueries over the same source into one scan, unlike union branches.
    all_counts = concat(
        *(
            build_count_subquery(relations[name], rules)
            for name, rules in _group_by_relation(check_by_rule).items()
        )
    )
    single_row_df = next(iter(relations.values())).sparkSession.range(
        1, numPartitions=1
    )
    return single_row_df.select(all_counts.alias("tallies")).select(inline("tallies"))


def list_rule_failures(
    rules: Iterable[RowRule], relations: Relations, id_columns: Sequence[str]
) -> DataFrame:
    """Return one row per relation, rule and failing row, with any ``id_columns`` the relation has."""

    def find_failures(df: DataFrame, relation_rules: list[RowRule]) -> DataFrame:
        conditions = {rule.name: rule.fails(df) for rule in relation_rules}
        return df.where(any_of(conditions.values())).select(
            explode(true_condition_names(conditions)).alias("rule"),
            *(name for name in id_columns if name in df.columns),
        )

    grouped = _group_by_relation(rules).items()
    return union_with_tag(
        {name: find_failures(relations[name], group) for name, group in grouped},
        "relation",
    )


def run_checks(checks: Sequence[Check], relations: Relations) -> DataFrame:
    """Return each check's failure count and status. All checks run, even if some fail."""
    counts = [
        check.violations(relations).agg(*check.labels(), F.count("*").alias("failures"))
        for check in checks
        if not check.row_rules()
    ]
    if rule_based_checks := [check for check in checks if check.row_rules()]:
        rule_counts = count_rule_failures(rule_based_checks, relations)
        per_check = rule_counts.groupBy("relation", "check_name", "severity")
        counts.append(per_check.agg(F.sum("failures").alias("failures")))
    status = when(col("failures") == 0, PASS).otherwise(col("severity"))
    return union_all(counts).withColumn("status", status)
