"""Tests for reading, auditing, serving and comparing published build outputs."""

import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from quotemart import cli
from quotemart.operators.metrics import with_metrics
from quotemart.operators.models import DIMENSION, PRICE_FACT, REPORT
from quotemart.quality.stored import diff_reports
from quotemart.queries.sql import statement
from quotemart.sources.inputs import literal_rows
from tests.builders import (
    utc_datetime,
    day,
    price_history,
    profile_row,
    to_sorted_tuples,
    write_inputs,
)
from tests.comparison import INPUT_TABLES

RUN_AT = utc_datetime("2026-06-02")

# Runs the saved catalog scripts and counts each model's rows without importing this package.
EXTERNAL_CLIENT_SCRIPT = """
import sys
from pathlib import Path
from pyspark.sql import SparkSession

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", False).getOrCreate()
for layer in ("marts", "staging", "intermediate"):
    script = max(Path(sys.argv[1], layer).glob("_catalog/*.sql"))
    for statement in script.read_text().split(";\\n")[:-1]:
        spark.sql(statement)
    for table in spark.catalog.listTables(f"prod_{layer}"):
        print(table.name, table.tableType, spark.table(f"prod_{layer}.{table.name}").count())
"""


def run(spark, *args) -> int:
    return cli.main([str(arg) for arg in args], spark)


def write_market_inputs(folder: Path, closes) -> str:
    return write_inputs(
        folder, price_history("AAA", closes), profiles=[profile_row("AAA")]
    )


def approx_if_float(value):
    return pytest.approx(value, 1e-6, 1e-6) if isinstance(value, float) else value


def copy_snapshot_as_of(source_dir: str, cutoff: datetime, target_dir: Path) -> str:
    target_dir.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet").filter(
            pc.field("_extracted_at") < cutoff
        )
        pq.write_table(table, target_dir / f"{name}.parquet")
    return str(target_dir)


def test_report_diff_ignores_rounding_and_recency(spark):
    schema = (
        "ticker string, trade_date int, close_price int, daily_return double, trend_label string, "
        "days_from_latest int"
    )
    old = [
        ("A", 1, 5, 2000.0, "x", 0),
        ("A", 2, 5, None, "x", 0),
        ("A", 3, 5, 0.0, "x", 0),
    ]
    new = [
        ("A", 1, 5, 2000.001, "x", 9),
        ("A", 2, 6, 0.0, "x", 0),
        ("A", 3, 5, 2e-6, None, 0),
    ]
    old = literal_rows(spark, [*old, ("GONE", 1, None, None, "x", 0)], schema)
    new = literal_rows(spark, [*new, ("NEW", 1, 7, None, "y", 0)], schema)
    assert to_sorted_tuples(diff_reports(old, new)) == [
        ("A", 2, "changed", "close_price,daily_return", 5, 6, "x", "x"),
        ("A", 3, "changed", "daily_return,trend_label", 5, 5, "x", None),
        ("GONE", 1, "removed", None, None, None, "x", None),
        ("NEW", 1, "added", None, None, 7, None, "y"),
    ]
    assert diff_reports(new, new).isEmpty()
