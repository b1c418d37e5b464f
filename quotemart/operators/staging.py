"""Staging: parse the append-only raw logs and keep the latest observation for each key.

Unparseable rows are filtered out before deduplication, so a key falls back to an older valid row
if its latest row is invalid. Timestamp ties are broken by column values, which makes the result
independent of row order, partitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    size,
    struct,
    trunc,
    when,
)

from quotemart.functions.clock import timestamp_literal
from quotemart.functions.parsing import (
    COUNT_PARSER,
    DATE_PARSER,
    MONEY_PARSER,
    TextParser,
)
from quotemart.functions.rows import all_of, select_evaluated_once
from quotemart.operators.frames import max_per_key
from quotemart.operators.repeats import (
    deduplicate_with_all_timestamps,
    deduplicate_with_latest_timestamp,
)
from quotemart.schemas import (
    BAR_KEY,
    BAR_VALUES,
    EXTRACTED_AT,
    PROFILE,
    RAW_BAR_VALUES,
    RAW_PROFILE,
)

STAGED_PRICE_COLUMNS = (*BAR_KEY, *BAR_VALUES, EXTRACTED_AT)
STAGED_COMPANY_COLUMNS = ("ticker", *PROFILE, EXTRACTED_AT)

_ROWS_PER_TASK = 400_000


class UnparseableValueError(ValueError):
    """Raised in strict mode when a raw value cannot be parsed as its column's type."""


@dataclass(frozen=True)
class RawLogSpec:
    """Parsing spec for a raw log: raw-to-staged column names and parsers for non-string columns."""

    names: Mapping[str, str]
    types: Mapping[str, TextParser]

    def parse(self, raw: DataFrame, *extra_columns: Column) -> DataFrame:
        """Convert rows to the staged schema, flagging fully parsed ones as ``readable``."""
        parsed_columns = {
            f"_typed_{name}": parser.parse(name) for name, parser in self.types.items()
        }
        is_valid = all_of(
            isnull(name) | isnotnull(f"_typed_{name}") for name in self.types
        )
        staged_columns = [
            col(f"_typed_{name}" if name in self.types else name).alias(staged_name)
            for name, staged_name in self.names.items()
        ]
        return raw.select("*", select_evaluated_once(**parsed_columns)).select(
            *staged_columns, EXTRACTED_AT, is_valid.alias("readable"), *extra_columns
        )

    def readable_rows(self, raw: DataFrame, *extra_columns: Column) -> DataFrame:
        """Parse the log and drop rows that contain unparseable values."""
        return self.parse(raw, *extra_columns).where("readable").drop("readable")

    def sightings(self, raw: DataFrame) -> DataFrame:
        """Return distinct valid rows, parsed, with their latest timestamp and ``first_seen_at``.

        Most rows are exact duplicates of earlier extracts. Deduplicating on the raw strings needs
        only a hash aggregate, and leaves far fewer rows to parse and sort.
        """
        distinct_df = raw.groupBy(*self.names).agg(
            F.max(EXTRACTED_AT).alias(EXTRACTED_AT),
            F.min(EXTRACTED_AT).alias("first_seen_at"),
        )
        return self.readable_rows(distinct_df, col("first_seen_at"))

    def unreadable_rows(self, raw: DataFrame) -> DataFrame:
        """Return raw rows to quarantine, with ``unreadable`` mapping invalid columns to values."""
        # One regex match per row is several times cheaper than one per value.
        joined_values = array_join(array(*self.types), ",", null_replacement="")
        fast_path_pattern = ",".join(parser.everyday for parser in self.types.values())
        failures = (
            when(
                isnotnull(name) & parser.parse(name).isNull(),
                struct(lit(name).alias("column"), col(name).alias("text")),
            )
            for name, parser in self.types.items()
        )
        return (
            raw.where(~joined_values.rlike(rf"^{fast_path_pattern}\z"))
            .select(
                "*",
                select_evaluated_once(
                    unreadable=map_from_entries(array_compact(array(*failures)))
                ),
            )
            .where(size("unreadable") > 0)
        )

    def unreadable_values(self, raw: DataFrame) -> DataFrame:
        """Return one row per unparseable value, with its symbol, raw date and extract timestamp."""
        key_columns = [name for name in ("symbol", "trade_date") if name in self.names]
        return self.unreadable_rows(raw).select(
            *key_columns,
            EXTRACTED_AT,
            explode("unreadable").alias("column_name", "raw_value"),
        )

    def require_readable(self, raw: DataFrame) -> None:
        """Raise if any value is unparseable, even in a row superseded by a later extract."""
        failure = self.unreadable_values(raw).first()
        if failure:
            raise UnparseableValueError(
                f"cannot read {failure.raw_value!r} as {failure.column_name} of {failure.symbol!r}"
            )


PRICE_LOG_SPEC = RawLogSpec(
    names=dict(zip(("symbol", "trade_date", *RAW_BAR_VALUES), (*BAR_KEY, *BAR_VALUES))),
    types={
        "trade_date": DATE_PARSER,
        "open": MONEY_PARSER,
        "high": MONEY_PARSER,
        "low": MONEY_PARSER,
        "close": MONEY_PARSER,
        "volume": COUNT_PARSER,
    },
)
PROFILE_LOG_SPEC = RawLogSpec(
    names=dict(zip(("symbol", *RAW_PROFILE), ("ticker", *PROFILE))),
    types={"MarketCapitalization": MONEY_PARSER},
)


def filter_extracted_before(raw: DataFrame, cutoff: datetime) -> DataFrame:
    """Return rows extracted before ``cutoff``, for replaying or auditing a past run."""
    return raw.where(col(EXTRACTED_AT) < timestamp_literal(cutoff))


def filter_extracted_since(raw: DataFrame, cutoff: datetime) -> DataFrame:
    """Return rows extracted at or after ``cutoff``."""
    return raw.where(col(EXTRACTED_AT) >= timestamp_literal(cutoff))


def deduplicate_bars(parsed_df: DataFrame) -> DataFrame:
    """Return the latest row per ticker and session from distinct, parsed price rows.

    Repartitions by ticker only, so downstream windows and joins on ticker need no further shuffle.
    """
    bars = max_per_key(
        parsed_df.repartition("ticker"), BAR_KEY, (EXTRACTED_AT, *BAR_VALUES)
    )
    return bars.select(*STAGED_PRICE_COLUMNS)


def stage_prices(
    raw: DataFrame,
    strict: bool = False,
    since: date | None = None,
    fold_first: bool = False,
) -> DataFrame:
    """Return the latest valid bar per ticker and session from the daily log.

    ``since`` keeps only sessions on or after that date. Valid date strings sort chronologically,
    so the filter is pushed down to the Parquet scan.

    ``fold_first`` deduplicates rows in Python workers as they are read, so one shuffle by ticker
    replaces two. Use it in plans that read the bars once, since each consumer parses them again.
    """
    if strict:
        PRICE_LOG_SPEC.require_readable(raw)
    if since:
        raw = raw.where(col("trade_date") >= since.isoformat())
    if fold_first:
        raw = deduplicate_with_latest_timestamp(
            raw.select(*PRICE_LOG_SPEC.names, EXTRACTED_AT)
        ).repartition("symbol")
    return deduplicate_bars(PRICE_LOG_SPEC.sightings(raw))


def get_latest_staged_session(raw: DataFrame) -> date | None:
    """Return the latest date ``stage_prices`` would yield for any ticker, without running it.

    Only rows for the log's latest date are parsed, unless none of them is valid.
    """
    dates = (
        raw.select("trade_date")
        .distinct()
        .select(select_evaluated_once(day=DATE_PARSER.parse("trade_date")))
    )
    max_date = dates.agg(F.max("day")).first()[0]

    def get_max_valid_date(df: DataFrame) -> date | None:
        valid_df = PRICE_LOG_SPEC.sightings(df).where(isnotnull("ticker"))
        return valid_df.agg(F.max("trade_date")).first()[0]

    return max_date and (
        get_max_valid_date(raw.where(col("trade_date") == max_date.isoformat()))
        or get_max_valid_date(raw)
    )


def stage_weekly_prices(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Return the latest valid bar per ticker and week, with weeks starting on Monday.

    The API dates a weekly bar by its latest session so far. Deduplicating on the week start lets a
    complete bar replace the partial one even though their dates differ.
    """
    if strict:
        PRICE_LOG_SPEC.require_readable(raw)
    keys = ("ticker", "week_start")
    weekly_df = PRICE_LOG_SPEC.sightings(raw).withColumn(
        "week_start", trunc("trade_date", "week")
    )
    bars = max_per_key(weekly_df, keys, (EXTRACTED_AT, "trade_date", *BAR_VALUES))
    return bars.select(*keys, "trade_date", *BAR_VALUES, EXTRACTED_AT)


def stage_companies(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Return the latest valid profile per ticker from the overview log, leaving strings as is."""
    if strict:
        PROFILE_LOG_SPEC.require_readable(raw)
    profiles = PROFILE_LOG_SPEC.readable_rows(raw)
    latest_profiles = max_per_key(profiles, ["ticker"], (EXTRACTED_AT, *PROFILE))
    return latest_profiles.select(*STAGED_COMPANY_COLUMNS)


def price_observations(
    raw: DataFrame, fold_first: bool = False, only_reworded: bool = False
) -> DataFrame:
    """Return the price history as one parsed row per ticker, date and extract timestamp.

    The log is repartitioned by ticker and session, so operations on a bar's history need no further
    shuffle. Each extract covers a hundred sessions, which spreads a hot symbol across partitions.
    Rows are shuffled as strings, where duplicate bars compress well, and then parsed on all cores.

    ``fold_first`` deduplicates rows in Python workers as they are read. A duplicated bar is then
    shuffled and parsed once, with an array of its timestamps.

    ``only_reworded`` skips, before parsing, sessions whose rows all have identical raw values,
    since they cannot contain a restatement.
    """
    session = col("_session")
    # Spark would size partitions by shuffle bytes, a poor estimate for such compressible rows.
    num_partitions = max(
        raw.count() // _ROWS_PER_TASK, raw.sparkSession.sparkContext.defaultParallelism
    )
    if fold_first:
        raw = deduplicate_with_all_timestamps(
            raw.select(*PRICE_LOG_SPEC.names, EXTRACTED_AT)
        )
    # Parse the date here so the raw string is neither shuffled nor parsed again.
    partitioned_df = (
        raw.select("*", select_evaluated_once(_session=DATE_PARSER.parse("trade_date")))
        .where(isnull("trade_date") | session.isNotNull())
        .drop("trade_date")
        .repartition(num_partitions, "symbol", session)
        .withColumn("trade_date", lit(None).cast("string"))
    )
    if only_reworded:
        raw_values = struct(*RAW_BAR_VALUES)
        bar_window = Window.partitionBy("symbol", session)
        values_differ = F.min(raw_values).over(bar_window) != F.max(raw_values).over(
            bar_window
        )
        partitioned_df = partitioned_df.withColumn("_reworded", values_differ).where(
            "_reworded"
        )
    parsed_df = PRICE_LOG_SPEC.readable_rows(partitioned_df, session).withColumn(
        "trade_date", session
    )
    if fold_first:
        parsed_df = parsed_df.withColumn(EXTRACTED_AT, explode(EXTRACTED_AT))
    return max_per_key(parsed_df, (*BAR_KEY, EXTRACTED_AT), BAR_VALUES)


def profile_observations(raw: DataFrame) -> DataFrame:
    """Return the profile history as one parsed row per ticker and extract timestamp."""
    return max_per_key(
        PROFILE_LOG_SPEC.readable_rows(raw), ("ticker", EXTRACTED_AT), PROFILE
    )
