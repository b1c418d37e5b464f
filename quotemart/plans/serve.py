"""Refresh only the models the dashboard needs, and serve its queries from the published report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from quotemart.functions.clock import to_utc
from quotemart.operators import dashboard
from quotemart.operators.models import PRICE_FACT, REPORT, build_models
from quotemart.operators.staging import (
    PRICE_LOG_SPEC,
    PROFILE_LOG_SPEC,
    stage_companies,
    stage_prices,
)
from quotemart.plans.build import BuildResult, dated_report, measure, publish, record
from quotemart.plans.facts import (
    get_fact_table,
    get_latest_stored_session,
    read_sessions,
    exclude_retracted,
)
from quotemart.plans.warehouse import Warehouse
from quotemart.quality.checks import CrossCheck
from quotemart.quality.gate import Severities, audit
from quotemart.quality.suite import build_full_suite, with_prechecks
from quotemart.session import run_concurrently
from quotemart.sources.scratch import materialize


def refresh_report(
    raw_prices: DataFrame,
    raw_profiles: DataFrame,
    warehouse: Warehouse,
    run_at: datetime | None = None,
    severities: Severities | None = None,
    grain: str = "day",
) -> BuildResult:
    """Build and validate the report and its upstream models, and publish the report if they pass.

    The price fact is neither built nor reconciled against. If validation fails, the published
    report is left unchanged.
    """
    run_at, marts = to_utc(run_at), warehouse.marts
    raw_prices = exclude_retracted(raw_prices, marts)
    bars, companies = run_concurrently(
        warehouse.spark,
        partial(measure, stage_prices(raw_prices)),
        partial(materialize, stage_companies(raw_profiles), "companies"),
    )
    models = build_models(bars, companies, run_at)
    models[REPORT] = dated_report(models)
    del models[PRICE_FACT]
    checks = [
        check
        for check in build_full_suite(run_at.date())
        if check.relation in models and not isinstance(check, CrossCheck)
    ]
    unparseable_rows = {
        "prices": PRICE_LOG_SPEC.unreadable_rows(raw_prices),
        "profiles": PROFILE_LOG_SPEC.unreadable_rows(raw_profiles),
    }
    audit_result = audit(
        with_prechecks(checks), models, unparseable_rows
    ).with_severities(severities)
    record(audit_result, warehouse.work)
    if audit_result.passed:
        publish(
            marts, [get_fact_table(marts, REPORT, grain).write(models[REPORT])], run_at
        )
    return BuildResult(models, audit_result)


class PublishedReport:
    """Dashboard queries that read only the report partitions they need, and no raw tables."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.marts.table(REPORT)
        self.published_at = datetime.fromisoformat(
            self.table.properties()["published_at"]
        )
        self._latest: dict[str, date] = {}

    def scorecard(self) -> DataFrame:
        return dashboard.latest_scorecard(self._recent(0))

    def trend(self, days: int, sectors: Sequence[str]) -> DataFrame:
        return dashboard.trend_series(self._recent(days), days, sectors)

    def market_caps(self) -> DataFrame:
        return dashboard.market_caps(self.table.read())

    def _recent(self, days: int) -> DataFrame:
        published_at = self.table.properties()["published_at"]
        if published_at not in self._latest:
            self._latest[published_at] = (
                get_latest_stored_session(self.table) or date.min
            )
        latest_date = self._latest[published_at]
        return read_sessions(
            self.table, date.fromordinal(max(latest_date.toordinal() - days, 1))
        )
