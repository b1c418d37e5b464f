"""Tests for the physical plan properties that determine whether a job scales to a large log."""

import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from quotemart.operators import history
from quotemart.operators.frames import join_aggregate, full_outer_join_as_structs
from quotemart.operators.marts import build_price_fact
from quotemart.operators.metrics import daily_returns, with_metrics
from quotemart.operators.models import (
    PERFORMANCE,
    PRICE_FACT,
    REPORT,
    STAGED_PRICES,
)
from quotemart.operators.smoothing import exponential_trend
from quotemart.operators.staging import price_observations, stage_prices
from quotemart.operators.timeline import Timeline
from quotemart.plans.facts import get_fact_table, merge_price_log, retract
from quotemart.quality.checks import CrossCheck, unique
from quotemart.quality.diagnostics import find_stale_price_runs
from quotemart.quality.suite import KEY_CHECKS, build_full_suite
from quotemart.queries.catalog import all_queries
from quotemart.queries.common import report, scratch_fact
from quotemart.sources.feeds import DAILY
from quotemart.sources.inputs import read_raw
from quotemart.sources.tables import Schema
from tests.builders import (
    utc_datetime,
    make_bars_df,
    by_date,
    day,
    price_history,
    price_row,
    make_raw_prices_df,
    to_sorted_tuples,
)


@pytest.fixture
def final_plan(spark, awkward_folder, capsys):
    """Return a function that runs a named query or DataFrame and returns its final plan."""

    def explain(query) -> str:
        df = (
            all_queries()[query](spark, awkward_folder)
            if isinstance(query, str)
            else query
        )
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_executed_operators(plan: str) -> list[str]:
    """Return the executed operator names, including subqueries, top-down for each plan tree."""
    trees = re.findall(r"== Final Plan ==(.*?)== Initial Plan ==", plan, re.DOTALL)
    return re.findall(r"([A-Z]\w+)[\w .]* \(\d+\)", "".join(trees))


def test_skewed_symbol_is_aggregated_by_session_before_windows(final_plan):
    operators = get_executed_operators(final_plan("rolling_windows"))[::-1]
    steps = [
        name for name in operators if name.endswith(("Aggregate", "Exchange", "Window"))
    ]
    assert steps == [
        *("HashAggregate", "Exchange", "HashAggregate"),
        *("Exchange", "SortAggregate", "SortAggregate"),
        *("Window", "Window", "Window"),
    ]
    assert "Sort" not in operators[operators.index("Window") :]


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        ("latest_scorecard", 2),
        ("trend_series", 2),
        ("check_future_dates", 1),
        ("price_restatements", 1),
        ("approx_heavy_symbols", 1),
    ],
)
def test_each_input_is_scanned_once_without_python_or_nested_loops(
    final_plan, query, tables
):
    operators = get_executed_operators(final_plan(query))
    assert operators.count("Scan") == tables
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", " ".join(operators))


def test_merge_cutoff_is_pushed_down_to_parquet(spark, awkward_folder, final_plan):
    recent_df = stage_prices(
        read_raw(spark, awkward_folder, DAILY), since=day("2026-06-20")
    )
    assert "GreaterThanOrEqual(trade_date,2026-06-20)" in final_plan(recent_df)


def test_raw_log_null_checks_are_pushed_down_to_parquet(final_plan):
    assert "[Or(Or(IsNull(symbol),IsNull(trade_date))" in final_plan("check_not_null")


def test_unused_profile_columns_are_pruned(final_plan):
    assert "Description" not in final_plan("market_cap_per_ticker")


def test_top_movers_are_limited_before_shuffle(final_plan):
    assert (
        get_executed_operators(final_plan("top_movers")).count("WindowGroupLimit") == 2
    )


def test_skew_join_is_used_when_aggregate_is_too_large_to_broadcast(spark, final_plan):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(30_000, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )
    assert "skew=true" in final_plan(
        join_aggregate(df, df.groupBy("key").count(), ["key"])
    )


def test_monthly_partitions_are_written_with_zstd_and_no_extra_shuffle(
    spark, tmp_path, final_plan
):
    fact = get_fact_table(Schema(spark, str(tmp_path), "marts"), "fact", "month")
    bars_df = make_bars_df(spark, price_history("AAA", range(40)))
    assert (
        get_executed_operators(final_plan(fact.partitioning.arrange(bars_df))).count(
            "Exchange"
        )
        == 2
    )
    assert fact.replace(bars_df).read().count() == 40
    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_failing_rows_are_selected_with_broadcast_semi_join(spark, final_plan):
    df = spark.range(1_000_000).selectExpr(
        "string(id % 999999) AS ticker", "0 AS trade_date"
    )
    cross_check = CrossCheck(
        "bars", "first", lambda relations: relations["bars"].where("ticker = '0'")
    )
    for check in (unique("bars", "ticker", "trade_date"), cross_check):
        failing_df = check.failing_rows({"bars": df})
        assert set(to_sorted_tuples(failing_df)) == {("0", 0)}
        assert "SortMergeJoin LeftSemi" not in (plan := final_plan(failing_df))
        assert "BroadcastHashJoin LeftSemi" in plan


def test_table_is_bucketed_only_if_last_write_was_bucketed(spark, tmp_path, final_plan):
    table = Schema(spark, f"{tmp_path}/the lake", "marts").table("numbers")
    df = spark.range(9)
    table.replace(df).replace_in_buckets(df.repartition("id"), ["id"])
    for statement in table.definition():
        spark.sql(statement)
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(df)
    assert "Exchange" not in final_plan(table.read().distinct())
    assert to_sorted_tuples(
        table.replace(df.union(df)).read().distinct()
    ) == to_sorted_tuples(df)


def test_point_in_time_signals_look_up_only_restated_closes(spark, monkeypatch):
    rows = price_history("AAA", [10] * 60)
    for close, extracted_at in (
        (40, "2026-06-02"),
        (10, "2026-06-03"),
        (10, "2026-06-04"),
    ):
        rows.append(
            price_row("AAA", rows[59]["trade_date"], close, utc_datetime(extracted_at))
        )
    input_counts, original_as_of = [], Timeline.as_of

    def as_of_spy(timeline, probes, events, columns):
        input_counts.append((probes.count(), events.count()))
        return original_as_of(timeline, probes, events, columns)

    monkeypatch.setattr(Timeline, "as_of", as_of_spy)
    signals_df = history.signals_as_known(
        price_observations(make_raw_prices_df(spark, rows))
    )
    means = to_sorted_tuples(signals_df, "_extracted_at", "close_ma_30_session")
    assert [mean for _, mean in means] == [10, 11, 10, 10]
    assert input_counts == [(2, 3)]


def test_price_key_check_shuffles_only_if_duplicates_are_possible(spark, final_plan):
    (check,) = (check for check in KEY_CHECKS if check.name == "unique:daily_price_key")
    keys_df = spark.range(50).selectExpr("md5(string(id)) AS daily_price_key")
    assert "Exchange" not in final_plan(check.violations({check.relation: keys_df}))
    duplicates_df = check.violations({check.relation: keys_df.union(keys_df.limit(3))})
    assert to_sorted_tuples(duplicates_df, "occurrences") == [(2,)] * 3


def test_struct_join_matches_full_outer_join_with_null_and_duplicate_keys(spark):
    old_df = spark.range(9).selectExpr("nullif(id % 4, 0) AS key", "id")
    new_df = spark.range(9).selectExpr("nullif(id % 4 + 2, 5) AS key", "id")
    expected_df = old_df.join(new_df.toDF("key", "new_id"), "key", "full")
    actual_df = full_outer_join_as_structs({"old": old_df, "new": new_df}, ["key"])
    assert to_sorted_tuples(
        actual_df.selectExpr("key", "old.id", "new.id AS new_id")
    ) == to_sorted_tuples(expected_df)


def test_log_compaction_uses_one_shuffle(spark, awkward_folder, final_plan):
    versions_df = history.build_bar_versions(
        price_observations(read_raw(spark, awkward_folder, DAILY))
    )
    assert get_executed_operators(final_plan(versions_df)).count("Exchange") == 1


def test_restatement_ages_shuffle_log_once_and_counts_twice(final_plan):
    assert get_executed_operators(final_plan("restatement_ages")).count("Exchange") == 3


def test_restatements_use_one_shuffle_by_symbol_and_session(final_plan):
    plan = final_plan("price_restatements")
    assert get_executed_operators(plan).count("Exchange") == 1
    assert re.search(r"hashpartitioning\(symbol#\d+, _session#\d+", plan)


def test_stale_runs_are_found_without_aggregating_all_runs(spark, final_plan):
    rows = price_history("AAA", [1, 1, 2, None, None, 2, 2, 2])
    rows[6]["volume"] = "0"
    runs_df = find_stale_price_runs(make_bars_df(spark, rows), min_sessions=2)
    operators = get_executed_operators(final_plan(runs_df))
    assert not re.search("Aggregate", " ".join(operators[: operators.index("Window")]))
    assert to_sorted_tuples(
        runs_df, "close_price", "sessions", "sessions_with_volume"
    ) == [(1, 2, 2), (2, 3, 2)]


def test_retraction_anti_joins_stored_rows_by_extract(
    spark, tmp_path, monkeypatch, final_plan
):
    raw_df = make_raw_prices_df(
        spark, price_history("AAA", [1, 2]) + price_history("BBB", [3])
    )
    fact = merge_price_log(
        get_fact_table(Schema(spark, str(tmp_path), "marts"), "fact", "month"), raw_df
    )
    plans, original_write = [], fact.write

    def write_spy(df, replacing):
        plans.append(final_plan(df))
        return original_write(df, replacing)

    monkeypatch.setattr(fact, "write", write_spy)
    assert to_sorted_tuples(
        retract(fact, raw_df, raw_df.where("symbol = 'AAA'")).read(), "ticker"
    ) == [("BBB",)]
    join_keys = re.findall(r"Left keys (.*)\n.*\nJoin type: LeftAnti", plans[0])
    assert join_keys and not any("trade_date" in key for key in join_keys)


def test_initial_merge_writes_fact_without_range_repartitioning(
    spark, awkward_folder, final_plan
):
    fact = scratch_fact(spark, "fact")
    df = build_price_fact(stage_prices(read_raw(spark, awkward_folder, DAILY)))
    assert "rangepartitioning" not in final_plan(fact.partitioning.arrange(df))


def test_smoothing_is_batched_and_independent_of_arrow_batch_size(spark, final_plan):
    rows = price_history("AAA", [None, None, 4, None, 8, 2, 2]) + price_history(
        "BBB", [None, 1, 3]
    )
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    default_batch_df, small_batch_df = (
        exponential_trend(daily_returns(make_bars_df(spark_session, rows)), spans=(3,))
        for spark_session in (spark, session)
    )
    assert "collect_list" not in final_plan(small_batch_df)
    assert by_date(small_batch_df, "ema_3") == [None, None, 4, 4, 6, 4, 3, None, 1, 2]
    assert to_sorted_tuples(small_batch_df) == to_sorted_tuples(default_batch_df)


def test_report_partitions_typed_bars_by_ticker_only(spark, awkward_folder, final_plan):
    plan = final_plan(report(spark, awkward_folder))
    assert not re.search(r"hashpartitioning\(ticker#\d+, trade_date", plan)


def test_pre_deduplicated_log_compacts_in_one_shuffle_and_keeps_observations(
    spark, awkward_folder, final_plan
):
    raw_df = read_raw(spark, awkward_folder, DAILY)
    observations_df = price_observations(raw_df, fold_first=True)
    operators = get_executed_operators(
        final_plan(history.build_bar_versions(observations_df))
    )
    assert (
        operators.count("Exchange") == 1
        and "MapInArrow" in operators[operators.index("Exchange") :]
    )
    assert to_sorted_tuples(observations_df) == to_sorted_tuples(
        price_observations(raw_df)
    )


def test_observation_shuffle_excludes_raw_date_string(spark, final_plan):
    # Synthetic dates: one valid, one invalid and one null.
    dates = enumerate(("2026-01-05", "2026-02-30", None))
    rows = [
        price_row("AAA", text, close) | {"trade_date": text} for close, text in dates
    ]
    observations_df = price_observations(make_raw_prices_df(spark, rows))
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", final_plan(observations_df))
    assert shuffle_inputs and not any(
        "trade_date" in columns for columns in shuffle_inputs
    )
    assert to_sorted_tuples(observations_df, "trade_date", "close_price") == [
        (day("2026-01-05"), 0),
        (None, 2),
    ]


def test_restatement_search_is_limited_to_sessions_with_changed_raw_values(spark):
    early = utc_datetime("2026-01-06")
    late = utc_datetime("2026-01-07")
    rows = [
        price_row(symbol, "2026-01-05", 1, extracted_at) | overrides
        for symbol, overrides_per_extract in {
            "SAME": ({}, {}),
            "SPELT": ({}, {"close": "1.00"}),
            "MOVED": ({}, {"volume": "7"}),
            "GAP": ({"open": None}, {"high": None}),
        }.items()
        for extracted_at, overrides in zip((early, late), overrides_per_extract)
    ]
    raw_df = make_raw_prices_df(spark, rows * 2)
    changed_df = price_observations(raw_df, only_reworded=True)
    assert set(to_sorted_tuples(changed_df, "ticker")) == {
        ("SPELT",),
        ("MOVED",),
        ("GAP",),
    }
    restatements = to_sorted_tuples(history.find_restatements(changed_df))
    assert restatements == to_sorted_tuples(
        history.find_restatements(price_observations(raw_df))
    )
    assert [row[0] for row in restatements] == ["GAP", "MOVED"]


def test_pre_deduplicated_log_stages_same_bars_in_one_shuffle(
    spark, awkward_folder, final_plan
):
    raw_df = read_raw(spark, awkward_folder, DAILY)
    bars_df = stage_prices(raw_df, fold_first=True)
    assert get_executed_operators(final_plan(bars_df)).count("Exchange") == 1
    assert to_sorted_tuples(bars_df) == to_sorted_tuples(stage_prices(raw_df))


def test_fact_comparison_shuffles_log_once_per_fact(
    spark, awkward_folder, monkeypatch, final_plan
):
    fact = scratch_fact(spark, "fact")
    plans = [final_plan("check_marts_agree")]
    original_write = fact.write

    def write_spy(df):
        plans.append(final_plan(df))
        return original_write(df)

    monkeypatch.setattr(fact, "write", write_spy)
    merge_price_log(fact, read_raw(spark, awkward_folder, DAILY))
    assert get_executed_operators(plans[1]).count("Exchange") == 1
    assert not re.search(r"hashpartitioning\(symbol#\d+, trade_date", "".join(plans))


def test_windows_pack_unused_price_columns_and_compute_exact_means(spark, final_plan):
    unit = Decimal("1e-9")
    levels = ("-5", "0", "0.1", "33333.33333333", "33333.34", "1e15")
    closes = {
        level: [Decimal(level) + n * n % 7 * unit for n in range(60)]
        for level in levels
    }
    closes["tie"] = [Decimal(7) + n % 2 * unit for n in range(60)]
    rows = [
        row
        for symbol, series in closes.items()
        for row in price_history(symbol, series)
    ]
    metrics_df = with_metrics(make_bars_df(spark, rows))
    window_inputs = re.findall(r"\) Window\nInput (.*)", final_plan(metrics_df))
    assert window_inputs and not any(
        "open_price" in columns for columns in window_inputs
    )
    assert by_date(metrics_df.where("session_index >= 30"), "close_ma_30_session") == [
        (sum(series[end - 30 : end]) / 30).quantize(unit, ROUND_HALF_UP)
        for _, series in sorted(closes.items())
        for end in range(30, 61)
    ]
