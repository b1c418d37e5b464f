"""Tests for the build and the nightly job, mostly run through the CLI."""

import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from quotemart import cli
from quotemart.functions.clock import to_utc
from quotemart.operators.models import PRICE_FACT, REPORT
from quotemart.plans import nightly
from quotemart.schemas import RESPONSES
from quotemart.sources.feeds import DAILY, OVERVIEW
from quotemart.sources.inputs import read_raw
from tests.builders import (
    DEFAULT_EXTRACTED_AT,
    utc_datetime,
    by_date,
    price_body,
    price_row,
    profile_fields,
    response_row,
    to_sorted_tuples,
    weekdays,
    write_inputs,
    write_rows,
)


def run(spark, *args) -> int:
    return cli.main([str(arg) for arg in args], spark)


def make_nightly_responses(path, closes, day_offset: int):
    """Write responses for one ticker's first sessions, extracted `day_offset` days after the default."""
    extracted_at = DEFAULT_EXTRACTED_AT + timedelta(days=day_offset)
    bodies = {
        DAILY: price_body(dict(zip(weekdays(99), closes))),
        OVERVIEW: profile_fields("AAA"),
    }
    rows = [
        response_row(feed, body, _extracted_at=extracted_at)
        for feed, body in bodies.items()
    ]
    write_rows(path / "part.parquet", rows, RESPONSES)
    return path


def test_load_and_freshness_exit_codes(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    load_args = (
        "load",
        "--responses",
        make_nightly_responses(tmp_path / "landing", [1], 0),
        "--raw",
        raw_dir,
    )
    assert run(spark, *load_args, "--feeds", "daily", "--dry-run") == 0
    assert run(spark, *load_args, "--feeds", "all") == 1
    assert not raw_dir.exists()
    with pytest.raises(SystemExit):
        run(spark, *load_args)
    assert run(spark, *load_args, "--feeds", "daily", "overview") == 0
    freshness_args = ("freshness", "--run-at", "2026-07-01", "--feeds")
    assert run(spark, *freshness_args, "overview", "--raw", raw_dir) == 0
    assert run(spark, *freshness_args, "daily", "--raw", raw_dir) == 1
    assert run(spark, *freshness_args, "daily", "--raw", tmp_path / "nowhere") == 2


def test_violations_command_prints_failing_rows(spark, tmp_path, capsys):
    rows = [
        price_row("SOUND", "2026-01-05", 5),
        price_row("UPSIDE", "2026-01-05", 5, high="1"),
    ]
    raw_dir = write_inputs(tmp_path, rows)
    assert (
        run(spark, "violations", "staged_prices.high_not_below_low", "--raw", raw_dir)
        == 0
    )
    stdout = capsys.readouterr().out
    assert "UPSIDE" in stdout and "SOUND" not in stdout
    assert run(spark, "violations", "no.such_check", "--raw", raw_dir) == 2


def test_query_command_uses_current_time_and_writes_output(spark, tmp_path):
    raw_dir = write_inputs(
        tmp_path, [price_row("AAA", "2026-01-05", 1, to_utc() - timedelta(hours=40))]
    )
    assert (
        run(spark, "query", "source_freshness", raw_dir, "--output", tmp_path / "out")
        == 0
    )
    statuses = dict(
        to_sorted_tuples(spark.read.parquet(f"{tmp_path}/out"), "table_name", "status")
    )
    assert len(statuses) == 3 and statuses[DAILY.table] == "warn"
