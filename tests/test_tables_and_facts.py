from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col

from quotemart.operators.marts import build_performance_fact
from quotemart.operators.metrics import with_metrics
from quotemart.plans.facts import (
    get_fact_table,
    merge_bars,
    merge_price_log,
    read_sessions,
    refresh_performance,
    repair_price_fact,
    retract,
)
from quotemart.quality.suite import find_close_mismatches
from quotemart.sources.logs import ParquetLog
from quotemart.sources.scratch import create_scratch_folder
from quotemart.sources.tables import Schema, Table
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
from tests.comparison import assert_same_rows

FIRST = utc_datetime("2026-01-10")
SECOND = utc_datetime("2026-01-13")
THIRD = utc_datetime("2026-01-14")

FIRST_EXTRACT = price_history("AAA", range(10, 15), FIRST)
BOTH_EXTRACTS = FIRST_EXTRACT + [
    price_row("AAA", "2026-01-05", 20, SECOND),
    price_row("AAA", "2026-01-06", 21, SECOND),
    price_row("AAA", "2026-01-12", 15, SECOND),
    price_row("BBB", "2026-01-05", 50, SECOND),
    price_row("BBB", "2026-01-12", 51, SECOND),
]


@pytest.fixture
def schema(spark, tmp_path) -> Schema:
    return Schema(spark, str(tmp_path), "marts")


@pytest.fixture
def fact(spark, schema) -> Table:
    return merge_price_log(
        get_fact_table(schema, "fact"), make_raw_prices_df(spark, FIRST_EXTRACT), FIRST
    )


def list_files_by_partition(table: Table) -> dict[str, list[str]]:
    files = table.read().inputFiles()
    return {
        partition: sorted(f for f in files if f"={partition}/" in f)
        for partition in table.partitions()
    }


def make_failing_df(spark):
    return spark.range(100, numPartitions=4).where(assert_true(col("id") < 99).isNull())


def test_failed_write_leaves_table_unchanged(spark, schema):
    table = schema.table("numbers").replace(spark.range(7)).replace(spark.range(3))
    with pytest.raises(Exception, match="is not true"):
        table.replace(make_failing_df(spark))
    assert to_sorted_tuples(spark.table(table.name)) == [(0,), (1,), (2,)]


def test_pending_write_can_be_previewed_but_is_hidden_until_published(spark, schema):
    table = schema.table("numbers")
    pending_write = table.write(spark.range(2))
    assert pending_write.preview().count() == 2 and not table.exists()
    assert pending_write.publish().read().count() == 2


def test_log_is_plain_parquet_with_atomic_idempotent_appends(spark, tmp_path):
    log = ParquetLog(spark, str(tmp_path), "numbers")
    for batch_id in ("a: 1/2", "b", "a: 1/2"):
        log.append(spark.range(2), batch_id)
    with pytest.raises(Exception, match="is not true"):
        log.append(make_failing_df(spark), "c")
    assert log.read().count() == spark.read.parquet(f"{tmp_path}/numbers").count() == 4
    with pytest.raises(TypeError):
        log.append(spark.range(1).selectExpr("string(id) AS id"), "c")


@pytest.mark.parametrize("grain", ["day", "month"])
def test_date_range_read_prunes_partitions(spark, schema, tmp_path, grain):
    dates = ("2026-01-30", "2026-02-02", "2026-02-20", "2026-03-02")
    raw_df = make_raw_prices_df(spark, [price_row("AAA", date, 1) for date in dates])
    fact = merge_price_log(get_fact_table(schema, "fact", grain), raw_df)
    for file in tmp_path.rglob("*=2026-0[13]-*/*.parquet"):
        file.write_text("must not be read")
    february_df = read_sessions(fact, day("2026-02-10"), day("2026-02-28"))
    assert to_sorted_tuples(february_df, "trade_date") == [(day("2026-02-20"),)]


def test_retraction_restores_older_extracts_and_persists_across_merges(spark, fact):
    raw_df = make_raw_prices_df(
        spark, [*BOTH_EXTRACTS, price_row("AAA", "2026-01-14", 16, SECOND)]
    )
    before = list_files_by_partition(
        merge_price_log(fact, raw_df, SECOND, full_refresh=True)
    )
    faulty_df = raw_df.where("trade_date = '2026-01-14'")
    after = list_files_by_partition(retract(fact, raw_df, faulty_df, THIRD))
    assert by_date(fact.read(), "close_price") == [10, 11, 12, 13, 14, 50, 51]
    assert by_date(fact.read(), "_loaded_at") == [THIRD] * 2 + [SECOND] * 5
    assert [
        partition[-2:]
        for partition in before
        if after.get(partition) == before[partition]
    ] == ["07", "08", "09"]
    assert list_files_by_partition(retract(fact, raw_df, faulty_df)) == after
    assert by_date(merge_price_log(fact, raw_df).read(), "close_price") == [
        10,
        11,
        12,
        13,
        14,
        50,
        51,
    ]


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert create_scratch_folder(spark, "trial").startswith(checkpoint_dir)


@pytest.mark.parametrize(("grain", "count"), [("day", 3), ("month", 2), ("year", 1)])
def test_fact_is_partitioned_by_date_and_clustered_by_ticker(
    spark, schema, tmp_path, grain, count
):
    dates = ("2026-02-02", "2026-01-30", "2026-01-29")
    rows = [price_row(symbol, date, 1) for date in dates for symbol in "CAB"]
    fact = merge_price_log(
        get_fact_table(schema, "fact", grain), make_raw_prices_df(spark, rows)
    )
    assert len(fact.partitions()) == count
    assert schema.table("fact").read().columns[:3] == [
        "daily_price_key",
        "ticker",
        "trade_date",
    ]
    for file in Path(tmp_path).rglob("*.parquet"):
        tickers = pq.ParquetFile(file).read(["ticker"])["ticker"].to_pylist()
        assert tickers == sorted(tickers)


def test_merge_applies_same_three_day_lookback_to_all_tickers(spark, fact):
    before = list_files_by_partition(fact)
    merge_price_log(fact, make_raw_prices_df(spark, BOTH_EXTRACTS), SECOND)
    assert by_date(fact.read(), "close_price") == [10, 21, 12, 13, 14, 15, 51]
    assert by_date(fact.read(), "_loaded_at") == [FIRST] + [SECOND] * 6
    assert list_files_by_partition(fact)["2026-01-05"] == before["2026-01-05"]
    assert (
        sum(
            list_files_by_partition(fact)[partition] != files
            for partition, files in before.items()
        )
        == 4
    )
    mismatches_df = find_close_mismatches(
        fact.read(), make_bars_df(spark, BOTH_EXTRACTS)
    )
    assert to_sorted_tuples(mismatches_df) == [("AAA", day("2026-01-05"), 10, 20)]

    merged = fact.read().toArrow()
    assert_same_rows(
        merge_price_log(fact, make_raw_prices_df(spark, BOTH_EXTRACTS), SECOND).read(),
        merged,
    )


@pytest.mark.parametrize("options", [{"lookback_days": 4}, {"full_refresh": True}])
def test_longer_lookback_or_full_refresh_applies_old_corrections(spark, fact, options):
    merge_price_log(fact, make_raw_prices_df(spark, BOTH_EXTRACTS), SECOND, **options)
    assert by_date(fact.read(), "close_price") == [20, 21, 12, 13, 14, 15, 50, 51]


def test_merge_into_empty_fact_loads_all_rows(spark, schema):
    fact = merge_price_log(
        get_fact_table(schema, "fact"), make_raw_prices_df(spark, [])
    )
    assert fact.read().count() == 0
    assert (
        merge_price_log(fact, make_raw_prices_df(spark, BOTH_EXTRACTS)).read().count()
        == 8
    )


def test_merge_evolves_schema_without_dropping_columns(spark, schema):
    fact = get_fact_table(schema, "fact", "month")
    merge_bars(fact, make_bars_df(spark, FIRST_EXTRACT).drop("volume"), None)
    merge_bars(
        fact, make_bars_df(spark, FIRST_EXTRACT).drop("low_price"), day("2026-01-08")
    )
    assert by_date(fact.read(), "volume") == [None, None, None, 100, 100]
    assert by_date(fact.read(), "low_price") == [10, 11, 12, None, None]


def test_merge_rejects_mismatched_partitioning(spark, fact):
    with pytest.raises(ValueError, match="is partitioned by"):
        merge_price_log(
            get_fact_table(fact.schema, "fact", "year"),
            make_raw_prices_df(spark, BOTH_EXTRACTS),
        )


def test_repair_rewrites_only_partitions_missed_by_merge(spark, fact):
    merge_price_log(fact, make_raw_prices_df(spark, BOTH_EXTRACTS), SECOND)
    before = list_files_by_partition(fact)
    repair_price_fact(fact, make_bars_df(spark, BOTH_EXTRACTS), THIRD)
    after = list_files_by_partition(fact)
    assert by_date(fact.read(), "close_price") == [20, 21, 12, 13, 14, 15, 50, 51]
    assert [
        partition for partition in after if after[partition] != before[partition]
    ] == ["2026-01-05"]
    assert (
        list_files_by_partition(
            repair_price_fact(fact, make_bars_df(spark, BOTH_EXTRACTS))
        )
        == after
    )


def test_refresh_rewrites_ticker_from_first_change_and_matches_full_rebuild(
    spark, schema
):
    closes = [100 + n * n % 17 for n in range(120)]
    rows = price_history("AAA", closes, FIRST) + price_history("BBB", closes, FIRST)
    mart = get_fact_table(schema, "fact", "month")
    refresh_performance(mart, make_bars_df(spark, rows), FIRST)
    correction = price_row("AAA", rows[80]["trade_date"], 90, SECOND)
    refresh_performance(mart, make_bars_df(spark, [correction]), SECOND)
    corrected_df = make_bars_df(spark, [*rows, correction])
    refresh_performance(mart, corrected_df, THIRD)
    assert (
        by_date(mart.read(), "_loaded_at")
        == [FIRST] * 80 + [SECOND] * 40 + [FIRST] * 120
    )
    rebuilt_df = build_performance_fact(with_metrics(corrected_df)).drop(
        "_extracted_at", "_loaded_at"
    )
    assert_same_rows(mart.read().drop("_loaded_at"), rebuilt_df)
