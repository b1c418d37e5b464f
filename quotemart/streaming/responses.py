"""Streaming jobs over API responses, deduplicated by ``response_id``."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lag,
    lit,
    octet_length,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from quotemart.functions.clock import period_index, utc_date
from quotemart.functions.windows import cumulative_window
from quotemart.operators.responses import (
    ACCEPTED,
    API_MESSAGE,
    TRANSPORT_FAILURES,
    discover_columns,
    drop_records,
    rejected,
    get_rejected_responses,
    parse_responses,
    validate_responses,
    with_defects,
)
from quotemart.plans.load import identified, land, unpack_again
from quotemart.plans.merges import write_upsert
from quotemart.schemas import EXTRACTED_AT
from quotemart.session import cached
from quotemart.sources.tables import Partitioning, Schema
from quotemart.streaming.live_tables import LiveTable
from quotemart.streaming.sinks import start_foreach_batch

LOADED_CALLS = "loaded_calls"
EXTRACT_HEALTH = "extract_health"
FAILURE_BURSTS = "failure_bursts"
FAILED_CALLS = "failed_calls"


def load_continuously(
    responses: DataFrame, raw_location: str, interval: str | None = None
) -> StreamingQuery:
    """Load responses into the three raw tables exactly once and record each call's outcome.

    Redeliveries are deduplicated against the recorded outcomes rather than in the state store,
    which would shuffle every duplicate's body to one task. Duplicates share an extraction
    timestamp, so only that day's partition is read. Writes are keyed by micro-batch name, which
    makes replays idempotent.

    Responses are processed independently: column names are matched case-insensitively, and a
    response that cannot be stored is written to the rejects table with its defect.
    """
    partitioning = Partitioning.by_date(
        "extracted_on", "day", cluster_by=["response_id"]
    )

    def process_batch(batch_df: DataFrame, schema: Schema, batch_name: str) -> None:
        calls_table = schema.table(LOADED_CALLS, partitioning)
        new_df = batch_df.dropDuplicates(["function", "response_id"])
        if calls_table.exists():
            loaded_df = calls_table.read(partitioning.touched_by(batch_df)).where(
                col("batch") != batch_name
            )
            new_df = new_df.join(loaded_df, "response_id", "left_anti")
        new_df = identified(new_df)
        has_no_defect = isnull("defect")
        with cached(drop_records(with_defects(parse_responses(new_df)))) as metadata_df:
            columns = discover_columns(metadata_df.where(has_no_defect), fold_case=True)
            parsed_df = with_defects(unpack_again(new_df, metadata_df))
            land(
                parsed_df.where(has_no_defect),
                columns,
                get_rejected_responses(metadata_df),
                raw_location,
                batch_name,
            )
            outcomes_df = metadata_df.select(
                "response_id",
                "extracted_on",
                "table_name",
                "symbol",
                "status",
                "row_count",
            ).withColumn("batch", lit(batch_name))
            write_upsert(calls_table, outcomes_df, ["response_id"]).publish()

    with_date_df = responses.withColumn("extracted_on", utc_date(EXTRACTED_AT))
    return start_foreach_batch(
        with_date_df.writeStream, process_batch, raw_location, LOADED_CALLS, interval
    )


def aggregate_hourly_health(responses: DataFrame) -> DataFrame:
    """Aggregate call counts, outcomes and bytes received by UTC hour and endpoint."""
    status = col("status")
    calls_df = validate_responses(responses).select(
        "response_id",
        "function",
        EXTRACTED_AT,
        status,
        octet_length("body").alias("bytes"),
    )
    return (
        calls_df.dropDuplicates(["response_id"])
        .groupBy(
            window(EXTRACTED_AT, "1 hour")["start"].alias("hour_start"), "function"
        )
        .agg(
            count("*").alias("calls"),
            count_if(status == ACCEPTED).alias("accepted"),
            count_if(status == API_MESSAGE).alias("refused"),
            count_if(status.isin(*TRANSPORT_FAILURES)).alias("transport_failures"),
            count_if(~status.isin(ACCEPTED, API_MESSAGE, *TRANSPORT_FAILURES)).alias(
                "other_rejects"
            ),
            F.sum(coalesce("bytes", lit(0))).alias("body_bytes"),
        )
    )


def track_health(
    responses: DataFrame, destination: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``aggregate_hourly_health`` as a table, upserting changed totals per micro-batch."""

    def upsert_totals(totals_df: DataFrame, schema: Schema, _: str) -> None:
        LiveTable(schema, EXTRACT_HEALTH, ["hour_start", "function"]).update(totals_df)

    writer = aggregate_hourly_health(responses).writeStream.outputMode("update")
    return start_foreach_batch(
        writer, upsert_totals, destination, EXTRACT_HEALTH, interval
    )


def find_failure_bursts(failures_df: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize each run's failures into bursts of two or more, each within ``gap`` of the last.

    Failures in the same time bucket of width ``gap`` always belong to one burst. Pre-aggregating
    by bucket bounds the number of rows per run and hour, regardless of the size of an outage.
    """
    periods_df = failures_df.groupBy("run_id", period_index(EXTRACTED_AT, gap)).agg(
        F.min(EXTRACTED_AT).alias("first_at"),
        F.max(EXTRACTED_AT).alias("last_at"),
        count("*").alias("failures"),
        count_if(col("status") == API_MESSAGE).alias("refusals"),
    )
    run_window = Window.partitionBy("run_id").orderBy("first_at")
    return (
        periods_df.withColumn(
            "after_lull", col("first_at") > lag("last_at").over(run_window) + gap
        )
        .withColumn("burst", count_if("after_lull").over(cumulative_window(run_window)))
        .groupBy("run_id", "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("failures").alias("failures"),
            F.sum("refusals").alias("refusals"),
        )
        .where(col("failures") > 1)
        .drop("burst")
    )


def detect_bursts(
    responses: DataFrame,
    destination: str,
    gap: timedelta = timedelta(seconds=5),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of bursts of rejected responses, which indicate throttling or an outage.

    A late-arriving failure can merge two bursts, so bursts are recomputed for every affected run.
    """
    failures_df = rejected(validate_responses(responses)).select(
        "run_id", "response_id", EXTRACTED_AT, "status"
    )

    def process_batch(batch_df: DataFrame, schema: Schema, _: str) -> None:
        calls_table = LiveTable(schema, FAILED_CALLS, ["run_id", "response_id"])
        run_failures_df = calls_table.matching(
            calls_table.update(batch_df.distinct()), ["run_id"]
        )
        LiveTable(schema, FAILURE_BURSTS, ["run_id"]).update(
            find_failure_bursts(run_failures_df, gap)
        )

    return start_foreach_batch(
        failures_df.writeStream, process_batch, destination, FAILURE_BURSTS, interval
    )
