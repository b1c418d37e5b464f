"""Restatements, version history and point-in-time queries over the raw logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    datediff,
    inline,
    isnull,
    lag,
    last,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quotemart.functions.clock import utc_date
from quotemart.functions.rows import true_condition_names, select_evaluated_once
from quotemart.functions.windows import cumulative_window, unbounded_window
from quotemart.operators.frames import max_per_key, join_aggregate
from quotemart.operators.metrics import (
    DAILY_TREND,
    aggregate_latest_trend,
    with_metrics,
)
from quotemart.operators.timeline import SLICE_COLUMN, ROWS_PER_SLICE, Timeline
from quotemart.schemas import (
    BAR_KEY,
    BAR_VALUES,
    EXTRACTED_AT,
    MA_30,
    MA_50,
    PROFILE,
    RAW_BAR_VALUES,
    TREND_FLAG,
    VOLATILITY,
)
from quotemart.sources.feeds import OVERVIEW
from quotemart.sources.scratch import materialize

# Price rows for a hot symbol are already partitioned by session, so they can use wider time slices.
# These are maximum widths. ``Timeline.fitted_to`` reduces them based on a log's fetch frequency.
SESSION_TIMELINE = Timeline(BAR_KEY, EXTRACTED_AT, timedelta(days=14))
TICKER_TIMELINE = Timeline(("ticker",), EXTRACTED_AT, timedelta(hours=6))
SYMBOL_TIMELINE = Timeline(("symbol",), EXTRACTED_AT, timedelta(hours=6))


def find_restatements(
    observations_df: DataFrame, timeline: Timeline = SESSION_TIMELINE
) -> DataFrame:
    """Return price observations that differ from the previous one, with the changed fields."""
    changed_fields = true_condition_names(
        {
            raw_field: ~col(column).eqNullSafe(col("previous")[column])
            for raw_field, column in zip(RAW_BAR_VALUES, BAR_VALUES)
        }
    )
    return timeline.changes(observations_df, BAR_VALUES).select(
        *BAR_KEY,
        col(EXTRACTED_AT).alias("restated_at"),
        col("previous")[EXTRACTED_AT].alias("previous_extracted_at"),
        array_join(changed_fields, ",").alias("changed_fields"),
        col("previous.close_price").alias("old_close"),
        col("close_price").alias("new_close"),
        col("previous.volume").alias("old_volume"),
        col("volume").alias("new_volume"),
    )


def restatement_ages(restatements_df: DataFrame) -> DataFrame:
    """Count restatements by days since the trade date, with the cumulative share at each age.

    The window has no partition key because its input has only one row per age.
    """
    age_days = datediff(utc_date("restated_at"), "trade_date").cast("bigint")
    age_window = Window.orderBy("age_days")
    total = F.sum("restatements")
    return (
        restatements_df.groupBy(age_days.alias("age_days"))
        .agg(count("*").alias("restatements"))
        .withColumn(
            "share_up_to_age",
            total.over(cumulative_window(age_window))
            / total.over(unbounded_window(age_window)),
        )
    )


def build_bar_versions(
    observations_df: DataFrame, timeline: Timeline = SESSION_TIMELINE
) -> DataFrame:
    """Collapse the price log to one row per bar version, with its validity interval."""
    return timeline.versions(observations_df, BAR_VALUES)


def build_company_versions(
    observations_df: DataFrame, timeline: Timeline = TICKER_TIMELINE
) -> DataFrame:
    """Build an SCD Type 2 dimension of company profiles; ``valid_to`` is exclusive."""
    return timeline.versions(observations_df, PROFILE).select(
        "ticker",
        "version",
        *PROFILE,
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def with_profile_as_of(bars_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Add ``profile``, the company version as of the end of each bar's UTC day.

    Only the last version of a day can match, so both sides have at most one row per ticker and
    date. Unioning them and forward-filling the profile avoids a range join.
    """
    profile_columns = ("version", "valid_from", *PROFILE)
    dated_versions_df = versions_df.withColumn("trade_date", utc_date("valid_from"))
    profiles_df = max_per_key(dated_versions_df, BAR_KEY, profile_columns).select(
        *BAR_KEY, struct(*profile_columns).alias("profile"), lit(False).alias("_is_bar")
    )
    fill_window = cumulative_window(
        Window.partitionBy("ticker").orderBy("trade_date", "_is_bar")
    )
    return (
        bars_df.withColumn("_is_bar", lit(True))
        .unionByName(profiles_df, allowMissingColumns=True)
        .withColumn("profile", last("profile", ignorenulls=True).over(fill_window))
        .where("_is_bar")
        .drop("_is_bar")
    )


def detect_field_changes(
    raw_profiles_df: DataFrame, timeline: Timeline = SYMBOL_TIMELINE
) -> DataFrame:
    """Build a field-level change feed from the wide profile log, comparing values as strings.

    Extracts are compared before unpivoting, so only changed fields are exploded into rows.
    """
    fields = [
        name for name in raw_profiles_df.columns if name not in OVERVIEW.leading_columns
    ]
    extracts_df = raw_profiles_df.groupBy("symbol", EXTRACTED_AT).agg(
        array(*(F.max(col(f"`{name}`").cast("string")) for name in fields)).alias(
            "values"
        )
    )
    value_pairs = arrays_zip(
        lit(fields).alias("field_name"),
        col("previous.values").alias("old_value"),
        col("values").alias("new_value"),
    )
    changes = F.filter(
        value_pairs, lambda pair: ~pair["old_value"].eqNullSafe(pair["new_value"])
    )
    previous_extracted_at = col("previous")[EXTRACTED_AT].alias("previous_extracted_at")
    return (
        timeline.changes(extracts_df, ["values"])
        .select("symbol", EXTRACTED_AT, previous_extracted_at, inline(changes))
        .select(
            "symbol",
            EXTRACTED_AT,
            "field_name",
            "previous_extracted_at",
            "old_value",
            "new_value",
        )
    )


def signals_as_known(observations_df: DataFrame) -> DataFrame:
    """Compute the trend signal as of each extract, alongside its final value.

    A signal depends on the last 50 sessions known at the time. Each extract is expanded to those
    sessions and their closes are resolved as of its timestamp, so the cost is linear rather than
    quadratic in the number of extracts, and a hot symbol's extracts are distributed across the
    cluster. Only closes restated after the extract need an as-of lookup in the log; all others
    use the session's final close.
    """
    extract_key = ("ticker", EXTRACTED_AT)
    extracted_at = col(EXTRACTED_AT)
    closes_df = materialize(_build_close_histories(observations_df), "closes")
    sessions_df = closes_df.where(extracted_at.eqNullSafe(col("settled_at")))
    restated_df = closes_df.where("is_news AND settled_at > first_seen")
    extracts_df = materialize(closes_df.select(*extract_key).distinct(), "extracts")
    lookback_df = materialize(_get_sessions_as_of(extracts_df, sessions_df), "needed")
    resolved_df = SESSION_TIMELINE.fitted_to(extracts_df, ["ticker"]).as_of(
        lookback_df.where("NOT is_settled").drop("close_price"),
        restated_df,
        ["close_price"],
    )
    as_of_closes_df = lookback_df.where("is_settled").unionByName(resolved_df)
    signals_df = aggregate_latest_trend(
        as_of_closes_df, (*extract_key, "sessions_known")
    )
    final_flags_df = with_metrics(sessions_df).select(
        *BAR_KEY, col(TREND_FLAG).alias("final_flag")
    )
    return signals_df.join(final_flags_df, list(BAR_KEY)).select(
        *extract_key,
        "trade_date",
        col("sessions_known").alias("session_index"),
        "close_price",
        MA_30,
        MA_50,
        VOLATILITY,
        TREND_FLAG,
        "final_flag",
        (~col(TREND_FLAG).eqNullSafe(col("final_flag"))).alias("revised"),
    )


def _build_close_histories(observations_df: DataFrame) -> DataFrame:
    """Return each observed close with change-tracking columns.

    ``is_news`` flags a new or changed close. ``first_seen`` and ``settled_at`` are the timestamps
    of the session's first and last flagged observations.
    """
    extracted_at = col(EXTRACTED_AT)
    close = col("close_price")
    window = Window.partitionBy(*BAR_KEY).orderBy(extracted_at)
    is_new_value = lag(extracted_at).over(window).isNull() | ~close.eqNullSafe(
        lag(close).over(window)
    )
    return observations_df.select(
        *BAR_KEY, extracted_at, close, is_new_value.alias("is_news")
    ).withColumns(
        {
            "first_seen": F.min(extracted_at).over(unbounded_window(window)),
            "settled_at": F.max(when(col("is_news"), extracted_at)).over(
                unbounded_window(window)
            ),
        }
    )


def _get_sessions_as_of(extracts_df: DataFrame, sessions_df: DataFrame) -> DataFrame:
    """Return the latest sessions known as of each extract, limited to the metrics' lookback.

    Each row has the session's final close; ``is_settled`` is true if the close was already final
    at extraction time.
    """
    session_struct = struct("trade_date", "first_seen", "settled_at", "close_price")
    sessions_desc = sort_array(collect_list(session_struct), asc=False)
    calendars_df = sessions_df.groupBy("ticker").agg(sessions_desc.alias("calendar"))
    extracts_per_slice = ROWS_PER_SLICE // DAILY_TREND.bars_needed
    # The calendar is replicated to every slice, so only salt tickers with many extracts.
    slice_counts_df = extracts_df.groupBy("ticker").agg(
        ceil(count("*") / extracts_per_slice).alias("slices")
    )
    salt = pmod(xxhash64(EXTRACTED_AT), col("slices"))
    extracts_df = join_aggregate(extracts_df, slice_counts_df, ["ticker"]).withColumn(
        SLICE_COLUMN, salt
    )
    salted_calendars_df = (
        extracts_df.select("ticker", SLICE_COLUMN)
        .distinct()
        .join(calendars_df, "ticker")
    )
    known_sessions = F.filter(
        "calendar", lambda session: session["first_seen"] <= col(EXTRACTED_AT)
    )
    return (
        extracts_df.join(salted_calendars_df, ["ticker", SLICE_COLUMN])
        .select("ticker", EXTRACTED_AT, select_evaluated_once(known=known_sessions))
        .select(
            "ticker",
            EXTRACTED_AT,
            size("known").cast("bigint").alias("sessions_known"),
            F.slice("known", 1, DAILY_TREND.bars_needed).alias("recent"),
        )
        .select("*", posexplode("recent").alias("age", "bar"))
        .select(
            *(
                "ticker",
                EXTRACTED_AT,
                "sessions_known",
                "age",
                "bar.trade_date",
                "bar.close_price",
            ),
            (col("bar.settled_at") <= col(EXTRACTED_AT)).alias("is_settled"),
        )
    )
