"""Tests for streaming jobs with incremental and out-of-order input, crashes and restarts."""

import json
import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter

from quotemart import cli
from quotemart.queries import common, live
from quotemart.schemas import RESPONSES
from quotemart.sources.feeds import DAILY
from quotemart.sources.inputs import read_raw_stream, read_stream
from quotemart.sources.logs import ParquetLog
from quotemart.sources.tables import Schema
from quotemart.streaming import prices, responses
from quotemart.streaming.live_tables import LiveTable
from quotemart.streaming.sinks import read_result
from tests.builders import (
    DEFAULT_EXTRACTED_AT,
    make_companies_df,
    price_history,
    make_raw_prices_df,
    response_row,
    to_sorted_tuples,
    write_inputs,
    write_rows,
)
from tests.comparison import assert_same_rows

STREAMED_TABLES = {
    "stream_price_upsert": DAILY.table,
    "stream_ticker_scorecard": DAILY.table,
    "stream_restated_sessions": DAILY.table,
    "stream_bar_alerts": DAILY.table,
    "stream_load_responses": "api_responses",
    "stream_extract_health": "api_responses",
    "stream_failure_bursts": "api_responses",
}


def crash_after_each_batch(monkeypatch) -> None:
    """Make jobs fail after a micro-batch is written but before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def crashing_foreach_batch(self, process_batch):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("crash")

        return original_foreach_batch(self, process_then_crash)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", crashing_foreach_batch)


def test_late_arriving_failure_merges_two_bursts(spark, tmp_path):
    def ingest_failures(*offset_seconds: float) -> list[tuple]:
        timestamps = [
            DEFAULT_EXTRACTED_AT + timedelta(seconds=offset)
            for offset in offset_seconds
        ]
        rows = [
            response_row(DAILY, {"Note": "x"}, _extracted_at=timestamp)
            for timestamp in timestamps
        ]
        write_rows(tmp_path / "in" / f"{offset_seconds[0]}.parquet", rows, RESPONSES)
        stream = read_stream(spark, str(tmp_path / "in"), RESPONSES)
        responses.detect_bursts(stream, str(tmp_path)).awaitTermination()
        return to_sorted_tuples(
            read_result(spark, str(tmp_path), responses.FAILURE_BURSTS), "failures"
        )

    assert ingest_failures(0, 5, 15, 16, 21.000001) == [(2,), (2,)]
    assert ingest_failures(10) == [(5,)]


def test_streaming_and_batch_read_same_raw_rows(spark, tmp_path):
    raw_dir = write_inputs(tmp_path / "raw", price_history("PLAIN", [1]))
    log = ParquetLog(spark, raw_dir, DAILY.table)
    command = [
        "stream-prices",
        "alerts",
        "--raw",
        raw_dir,
        "--destination",
        str(tmp_path),
    ]

    def check_parity_and_get_tickers() -> list[str]:
        streamed_df = live.stream_price_upsert(spark, raw_dir).drop("daily_price_key")
        assert_same_rows(streamed_df, common.read_staged_bars(spark, raw_dir))
        return [ticker for (ticker,) in to_sorted_tuples(streamed_df, "ticker")]

    log.append(make_raw_prices_df(spark, price_history("ADDED", [2])), "a")
    log.write(make_raw_prices_df(spark, price_history("UNFINISHED", [3])), "b")
    assert (
        check_parity_and_get_tickers() == ["ADDED", "PLAIN"]
        and cli.main(command, spark) == 0
    )
    log.write(make_raw_prices_df(spark, price_history("NEW", [4])), "c", replace=True)()
    assert check_parity_and_get_tickers() == ["NEW"] and cli.main(command, spark) == 2


@pytest.mark.parametrize(
    ("job", "rows_written"),
    [("fact", 60), ("scorecard", 51), ("restated", 180), ("bursts", 2)],
)
def test_micro_batch_writes_only_affected_rows(spark, tmp_path, job, rows_written):
    output_dir = str(tmp_path / "out")

    def ingest_and_count_output_rows(symbol_ids: range, close: int) -> int:
        bars = [row for n in symbol_ids for row in price_history(f"T{n}", [close] * 60)]
        write_rows(tmp_path / f"{DAILY.table}/{close}.parquet", bars, DAILY.schema)
        failures = [response_row(DAILY, {"Note": "x"}, run_id=n) for n in symbol_ids]
        write_rows(tmp_path / f"calls/{close}.parquet", failures, RESPONSES)
        price_stream = read_raw_stream(spark, str(tmp_path), DAILY)
        response_stream = read_stream(spark, f"{tmp_path}/calls", RESPONSES)
        jobs = {
            "fact": lambda: prices.upsert_prices(price_stream, output_dir),
            "scorecard": lambda: prices.maintain_scorecard(
                price_stream, make_companies_df(spark, []), output_dir
            ),
            "restated": lambda: prices.track_restatements(price_stream, output_dir),
            "bursts": lambda: responses.detect_bursts(response_stream, output_dir),
        }
        jobs[job]().awaitTermination()
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(output_dir).rglob("*.parquet")
        )

    initial_row_count = ingest_and_count_output_rows(range(50), close=1)
    assert (
        ingest_and_count_output_rows(range(1), close=2) - initial_row_count
        == rows_written
    )


def test_compaction_preserves_live_table_rows(spark, tmp_path):
    table = LiveTable(
        Schema(spark, str(tmp_path), "live"), "numbers", ["id"], compact_every=2
    )
    for update in range(5):
        table.update(spark.range(update, 5).selectExpr("id", f"{update} AS value"))
    assert to_sorted_tuples(table.read()) == [(n, n) for n in range(5)]
    assert table.changes.partitions() == ["3", "4", "5"]
