"""Data quality queries: the full suite report and the failing rows for each type of check."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split

from quotemart.operators.frames import union_with_tag, union_all
from quotemart.operators.marts import build_performance_fact, build_price_fact
from quotemart.operators.metrics import rolling_windows, with_metrics
from quotemart.operators.models import ROLLING, build_models
from quotemart.operators.staging import PRICE_LOG_SPEC, PROFILE_LOG_SPEC
from quotemart.plans.build import CHECK_RESULTS
from quotemart.quality import diagnostics, freshness, suite
from quotemart.quality.checks import Relations, count_rule_failures, list_rule_failures
from quotemart.quality.gate import audit
from quotemart.queries.common import (
    EARLIER_RUN_AT,
    RUN_AT,
    read_staged_bars,
    read_staged_companies,
    responses,
    scratch_table,
    build_merged_fact,
)
from quotemart.schemas import BAR_KEY
from quotemart.sources.feeds import DAILY, FEEDS, Feed
from quotemart.sources.inputs import read_raw, read_raw_tables
from quotemart.sources.scratch import materialize

log = logging.getLogger(__name__)


def _build_relations(
    spark: SparkSession,
    folder: str,
    measured_bars: DataFrame,
    feeds: Sequence[Feed] = (),
) -> Relations:
    models = build_models(measured_bars, read_staged_companies(spark, folder), RUN_AT)
    return {**read_raw_tables(spark, folder, feeds), **models}


def _materialize_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the staged bars and add the metrics lazily.

    Intended for checks that read several models but no metric columns, which Spark then prunes.
    """
    return with_metrics(materialize(read_staged_bars(spark, folder), "bars"))


def _materialize_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(with_metrics(read_staged_bars(spark, folder)), "bars")


def quality_report(
    spark: SparkSession, folder: str, today: date = RUN_AT.date()
) -> DataFrame:
    """Return the failure count, severity and status of all 113 checks; log the overall result."""
    relations = _build_relations(
        spark, folder, _materialize_metrics(spark, folder), FEEDS
    )
    result = audit(suite.build_full_suite(today), relations)
    log.info(
        "the suite %s; errors: %s",
        "passes" if result.passed else "fails",
        result.errors,
    )
    return scratch_table(spark, CHECK_RESULTS).replace(result.report(spark)).read()


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls in each required column."""
    relations = _build_relations(spark, folder, _materialize_bars(spark, folder), FEEDS)
    return count_rule_failures(suite.NOT_NULL_CHECKS, relations).select(
        "relation", split("check_name", ":")[1].alias("column_name"), "failures"
    )


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate keys, which are expected in the raw logs but a defect in any model."""
    relations = _build_relations(spark, folder, _materialize_bars(spark, folder), FEEDS)
    return union_all(
        check.violations(relations).select(
            lit(check.relation).alias("relation"),
            lit(",".join(check.columns)).alias("key_columns"),
            *(
                col(c).cast("string").alias(f"key_{i}")
                for i, c in enumerate(check.columns, 1)
            ),
            "occurrences",
        )
        for check in (*suite.RAW_KEY_CHECKS, *suite.KEY_CHECKS)
    )


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return sectors and trend labels that are not among the accepted values."""
    relations = _build_relations(
        spark, folder, with_metrics(read_staged_bars(spark, folder))
    )
    return union_all(
        check.violations(relations).select(
            lit(check.relation).alias("relation"),
            lit(check.column).alias("column_name"),
            "value",
            "occurrences",
            lit(check.severity).alias("severity"),
        )
        for check in suite.VALUE_CHECKS
    )


def check_orphan_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Return fact rows that are missing from the report because their ticker has no profile."""
    relations = _build_relations(
        spark, folder, with_metrics(read_staged_bars(spark, folder))
    )
    orphans = {
        c.relation: c.violations(relations).select(*BAR_KEY)
        for c in suite.ORPHAN_CHECKS
    }
    return union_with_tag(orphans, "relation")


def check_price_rules(
    spark: SparkSession, folder: str, today: date = RUN_AT.date()
) -> DataFrame:
    """Return rows that fail a range check on prices, volume, date or market cap."""
    relations = _build_relations(spark, folder, _materialize_bars(spark, folder))
    return list_rule_failures(suite.price_rules(today), relations, BAR_KEY)


def check_metric_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Count in-scope and failing rows for the checks on returns, averages, flags and labels."""
    relations = _build_relations(spark, folder, _materialize_metrics(spark, folder))
    counts = count_rule_failures(suite.METRIC_RULES, relations, with_scope=True)
    return counts.withColumnRenamed("check_name", "rule")


def metric_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failing sessions counted by ``check_metric_rules``."""
    relations = _build_relations(spark, folder, _materialize_metrics(spark, folder))
    return list_rule_failures(suite.METRIC_RULES, relations, BAR_KEY)


def check_marts_agree(spark: SparkSession, folder: str) -> DataFrame:
    """Return sessions where the merged price fact and the rebuilt performance fact differ."""
    performance = build_performance_fact(
        with_metrics(read_staged_bars(spark, folder, fold_first=True)), RUN_AT
    )
    return suite.find_close_mismatches(
        build_merged_fact(spark, folder).read(), performance
    )


def check_future_dates(
    spark: SparkSession, folder: str, today: date = EARLIER_RUN_AT.date()
) -> DataFrame:
    """Return sessions dated after ``today`` in either fact table."""
    staged = read_staged_bars(spark, folder)
    return suite.find_future_sessions(
        build_price_fact(staged), build_performance_fact(with_metrics(staged)), today
    )


def check_session_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return bars dated more than five days after their ticker's previous bar."""
    gaps = suite.SESSION_GAPS.violations(
        {ROLLING: rolling_windows(read_staged_bars(spark, folder))}
    )
    return gaps.select(*BAR_KEY, "days_since_prev_session")


def check_volatility_warmup(spark: SparkSession, folder: str) -> DataFrame:
    """Return sessions whose volatility is still null after the warm-up period."""
    violations = suite.VOLATILITY_WARMUP.violations(
        {ROLLING: rolling_windows(read_staged_bars(spark, folder))}
    )
    return violations.select(*BAR_KEY, "session_index")


def unreadable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return all raw values that would fail strict staging, including those in superseded rows."""
    invalid_by_table = {
        feed.table: (
            PRICE_LOG_SPEC if feed.has_bars else PROFILE_LOG_SPEC
        ).unreadable_values(read_raw(spark, folder, feed))
        for feed in FEEDS
    }
    return union_with_tag(invalid_by_table, "table_name")


def source_freshness(
    spark: SparkSession, folder: str, now: datetime = RUN_AT
) -> DataFrame:
    """Return the age of each raw table's latest extract and whether it is stale."""
    return freshness.table_freshness(read_raw_tables(spark, folder), now)


def symbol_freshness(
    spark: SparkSession, folder: str, now: datetime = RUN_AT
) -> DataFrame:
    """Classify each symbol and feed as fresh, stale or never fetched."""
    return freshness.symbol_freshness(
        read_raw_tables(spark, folder), responses(spark, folder), now
    )


def stale_price_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return runs of five or more consecutive sessions with an identical close."""
    return diagnostics.find_stale_price_runs(read_staged_bars(spark, folder))


def repeated_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily extracts that were loaded more than once."""
    return diagnostics.repeated_extracts(read_raw(spark, folder, DAILY))


def symbol_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Return tickers that are likely aliases of a canonical ticker, with supporting evidence."""
    return diagnostics.symbol_aliases(read_staged_bars(spark, folder))
