"""Convert landed API responses to raw rows: validate, flatten and derive column names.

These transformations are purely structural. All values remain strings and are cast in staging.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_min,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    flatten,
    format_string,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    map_entries,
    map_keys,
    map_values,
    posexplode,
    raise_error,
    row_number,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    unix_micros,
    when,
)

from quotemart.functions.json_text import (
    restore_numbers,
    column_name,
    get_last_value,
    parse_nested_objects,
    parse_object,
    protect_numbers,
)
from quotemart.functions.rows import case_when, select_evaluated_once
from quotemart.schemas import EXTRACTED_AT, SOURCE_SERIES
from quotemart.sources.feeds import FEEDS, OVERVIEW, Feed

# Top-level keys that hold the API's error message when it rejects a request, usually with HTTP 200.
API_MESSAGE_KEYS = ("Error Message", "Note", "Information")

ACCEPTED = "accepted"
API_MESSAGE = "api_message"
TRANSPORT_FAILURES = ("transport_error", "http_error")

MAX_EXCERPT_CHARS = 200

# Status and defect reasons for accepted responses that cannot be stored.
UNUSABLE = "unusable"
MALFORMED_SERIES = "the series or one of its bars is not an object"
EMPTY_COLUMN_NAME = "a field gives no column name"
CASE_COLLISION = "two columns differ only in case"

FieldColumns = Mapping[str, Sequence[str]]


class InvalidFieldNameError(ValueError):
    """Raised when a batch's field names cannot be mapped to valid table columns."""


class MalformedSeriesError(ValueError):
    """Raised when an accepted price response's series is not an object of bars keyed by date."""


def per_feed(value_fn: Callable[[Feed], Column | str]) -> Column:
    """Return ``value_fn(feed)`` for each row's feed, or null if its ``function`` matches no feed."""
    return case_when(
        (col("function") == feed.function, value_fn(feed)) for feed in FEEDS
    )


def is_accepted() -> Column:
    """Return a predicate that is true for responses that passed validation."""
    return col("status") == ACCEPTED


def filter_by_feeds(responses: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Filter responses to those from the given feeds' endpoints."""
    return responses.where(col("function").isin([feed.function for feed in feeds]))


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``status``, rejection ``detail`` and top-level JSON ``members``.

    The first failing check determines the status. A response that passes them all is accepted.
    """
    members = col("members")
    status = col("status")
    keys = map_keys(members)
    status_expr = (
        when(per_feed(lambda feed: feed.table).isNull(), "unknown_function")
        .when(col("http_status").isNull(), "transport_error")
        .when(col("http_status").between(400, 599), "http_error")
        .when(members.isNull(), "not_json")
        .when(arrays_overlap(keys, lit(list(API_MESSAGE_KEYS))), API_MESSAGE)
        .when(size(keys) == 0, "empty")
        .when(
            ~array_contains(keys, per_feed(lambda feed: feed.required_key)),
            "missing_key",
        )
        .otherwise(ACCEPTED)
    )
    message = case_when(
        (array_contains(keys, key), get_last_value(members, key))
        for key in API_MESSAGE_KEYS
    )
    detail = (
        when(status == "not_json", substring("body", 1, MAX_EXCERPT_CHARS))
        .when(status == API_MESSAGE, message)
        .when(
            status == "missing_key", array_join(sort_array(array_distinct(keys)), ",")
        )
    )
    return (
        responses.select("*", select_evaluated_once(_json=protect_numbers(col("body"))))
        .select("*", select_evaluated_once(members=parse_object(col("_json"))))
        .withColumn("status", status_expr)
        .withColumn("detail", detail)
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with the rejection reason."""
    return validated.where(~is_accepted()).select(
        "response_id", "run_id", "symbol", "function", EXTRACTED_AT, "status", "detail"
    )


def get_rejected_responses(parsed: DataFrame) -> DataFrame:
    """Return rejected and defective responses, reporting any ``defect`` as the ``detail``."""
    overrides = {
        "status": when(isnotnull("defect"), UNUSABLE).otherwise(col("status")),
        "detail": coalesce("defect", "detail"),
    }
    return rejected(parsed.withColumns(overrides))


def parse_responses(responses: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Validate the feeds' responses and parse each body into ``records``, one per raw row.

    A record is a ``trade_date`` with a map of ``fields``. A price response has one per date, in
    date order; a profile has a single record with a null date; a rejected response has none.
    ``row_count`` and the distinct ``field_names`` (in first-seen order) are precomputed so that
    downstream steps need not scan the records. A series that isn't an object of objects is flagged
    as ``malformed`` and also has no records.
    """
    return _with_records(validate_responses(filter_by_feeds(responses, feeds)))


def parse_accepted_responses(
    accepted: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Parse already accepted responses like ``parse_responses``, parsing each body only once."""
    profile = when(col("function") == OVERVIEW.function, parse_object(col("_json")))
    return _with_records(
        filter_by_feeds(accepted, feeds)
        .select("*", select_evaluated_once(_json=protect_numbers(col("body"))))
        .select(
            "*", select_evaluated_once(members=profile), lit(ACCEPTED).alias("status")
        )
    )


def _with_records(validated: DataFrame) -> DataFrame:
    def parse_series(feed: Feed) -> Column:
        if not feed.has_bars:
            return lit(None)
        return parse_nested_objects(col("_json"), feed.required_key)

    profile = struct(
        lit(None).cast("string").alias("trade_date"), col("members").alias("fields")
    )
    has_bars = is_accepted() & (col("function") != OVERVIEW.function)
    is_malformed = has_bars & (
        isnull("_series") | exists(map_values("_series"), isnull)
    )
    records = (
        when(~is_accepted() | col("malformed"), array())
        .when(~has_bars, array(profile))
        .otherwise(_bars_by_date(col("_series"), col("_dates")))
    )
    record_keys = transform("records", lambda record: map_keys(record["fields"]))
    summary_columns = {
        "table_name": per_feed(lambda feed: feed.table),
        "row_count": size("records"),
        "field_names": array_distinct(flatten(record_keys)),
    }
    return (
        validated.select(
            "*",
            select_evaluated_once(_series=when(is_accepted(), per_feed(parse_series))),
        )
        .select(
            "*",
            select_evaluated_once(
                _dates=_sorted_keys(col("_series")), malformed=is_malformed
            ),
        )
        .select("*", select_evaluated_once(records=records))
        .withColumns(summary_columns)
        .drop("body", "members", "_json", "_series", "_dates")
    )


def _reserved_columns() -> Column:
    return per_feed(lambda feed: lit(list(feed.leading_columns)))


def _is_redundant_symbol(column: Column) -> Column:
    """Check whether a profile's column name duplicates ``symbol``, ignoring case."""
    return (col("function") == OVERVIEW.function) & lower(column).eqNullSafe("symbol")


def _all_column_names() -> Column:
    names = F.filter(
        transform("field_names", column_name), lambda name: ~_is_redundant_symbol(name)
    )
    return array_union(_reserved_columns(), names)


def with_defects(parsed: DataFrame) -> DataFrame:
    """Add ``defect``, the reason an accepted response cannot be stored even in isolation."""
    case_insensitive_count = size(array_distinct(transform("_columns", lower)))
    defect = (
        when(col("malformed"), MALFORMED_SERIES)
        .when(exists("_columns", isnull), EMPTY_COLUMN_NAME)
        .when(case_insensitive_count < size("_columns"), CASE_COLLISION)
    )
    with_column_names = parsed.withColumn("_columns", _all_column_names())
    return with_column_names.select(
        *parsed.columns, select_evaluated_once(defect=defect)
    )


def _sorted_keys(map_col: Column) -> Column:
    """Return a map's keys in sorted order, each paired with its original index."""
    indexed_keys = transform(
        map_keys(map_col),
        lambda key, index: struct(key.alias("key"), index.alias("place")),
    )
    return sort_array(indexed_keys)


def _bars_by_date(series: Column, dates: Column) -> Column:
    """Convert a series to records sorted by date, keeping the last bar for duplicate dates."""
    bars = map_values(series)
    unique_dates = F.filter(
        dates, lambda day, i: ~day["key"].eqNullSafe(get(dates, i + 1)["key"])
    )
    return transform(
        unique_dates,
        lambda day: struct(
            day["key"].alias("trade_date"), bars[day["place"]].alias("fields")
        ),
    )


def drop_records(parsed: DataFrame) -> DataFrame:
    """Drop ``records``, which counts, column discovery and reject reporting do not need."""
    return parsed.drop("records")


def response_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count parsed responses and the rows they contain."""
    return [
        count("*").alias("responses"),
        count_if(is_accepted()).alias("accepted"),
        count_if(~is_accepted()).alias("rejected"),
        F.sum("row_count").alias("rows_collected"),
    ]


def list_field_names(parsed: DataFrame) -> DataFrame:
    """List each endpoint's field names with their column names and response counts."""
    return (
        parsed.groupBy("function", "field_names")
        .agg(count_distinct("response_id").alias("responses"))
        .withColumn("field_name", explode("field_names"))
        .groupBy("function", "field_name")
        .agg(F.sum("responses").alias("responses"))
        .select(
            "function",
            "field_name",
            column_name(col("field_name")).alias("column_name"),
            "responses",
        )
    )


def _column_sources(parsed: DataFrame) -> DataFrame:
    """Return the source-to-column mappings for the raw tables, with the sort key ``first_seen``.

    The loader's reserved columns sort first and are flagged ``is_own``. A profile's redundant
    symbol field is dropped regardless of case. Most responses have the same list of fields, so the
    lists are deduplicated before they are exploded.
    """
    reserved = _reserved_columns()
    exploded_fields = posexplode(concat(reserved, "field_names")).alias(
        "place", "field_name"
    )
    is_reserved = (col("place") < size(reserved)).alias("is_own")
    return (
        parsed.where(col("row_count") > 0)
        .groupBy("table_name", "function", "field_names")
        .agg(
            F.min(struct(unix_micros(EXTRACTED_AT), "response_id")).alias(
                "first_response"
            )
        )
        .select("table_name", "function", "first_response", exploded_fields)
        .groupBy("table_name", "function", "field_name", is_reserved)
        .agg(F.min(struct("first_response", "place")).alias("first_seen"))
        .withColumn("column_name", column_name(col("field_name")))
        .where(col("is_own") | ~_is_redundant_symbol(col("column_name")))
    )


def infer_raw_columns(parsed: DataFrame) -> DataFrame:
    """Infer each raw table's schema from the batch, returning one row per column."""
    position_window = Window.partitionBy("table_name").orderBy("first_seen")
    data_type = when(col("column_name") == EXTRACTED_AT, "timestamp").otherwise(
        "string"
    )
    return (
        _column_sources(parsed)
        .where(isnotnull("column_name"))
        .groupBy("table_name", "column_name")
        .agg(F.min("first_seen").alias("first_seen"))
        .select(
            "table_name",
            "column_name",
            row_number().over(position_window).alias("position"),
            data_type.alias("data_type"),
        )
    )


def find_runs_with_defects(parsed: DataFrame) -> DataFrame:
    """Return the ``run_id`` and one ``defect`` for each run that cannot load as its own batch."""
    field_lists = parsed.where(col("row_count") > 0).select(
        "run_id", "function", "field_names"
    )
    case_collisions = (
        field_lists.distinct()
        .withColumn("column", explode(_all_column_names()))
        .groupBy("run_id", "function", lower("column"))
        .agg(when(F.min("column") < F.max("column"), CASE_COLLISION).alias("defect"))
    )
    defects = parsed.select("run_id", "defect").union(
        case_collisions.select("run_id", "defect")
    )
    return defects.dropna().groupBy("run_id").agg(F.min("defect").alias("defect"))


def require_well_formed(parsed: DataFrame) -> None:
    """Raise ``MalformedSeriesError`` if any accepted price response has a malformed series."""
    if (
        error_row := parsed.where(col("malformed"))
        .select(_malformed_series_message())
        .first()
    ):
        raise MalformedSeriesError(error_row[0])


def _malformed_series_message() -> Column:
    return format_string(
        f"response %s for %s: {MALFORMED_SERIES}", "response_id", "symbol"
    )


def discover_columns(
    parsed: DataFrame, fold_case: bool = False
) -> dict[Feed, FieldColumns]:
    """Map each non-empty feed's columns, in first-seen order, to their source fields.

    Raises ``InvalidFieldNameError`` if a field yields no column name, or if two columns differ only
    in case and ``fold_case`` is not set to merge them. The loader's reserved columns take
    precedence over fields of the same name.
    """
    feeds_by_table = {feed.table: feed for feed in FEEDS}
    columns_by_feed: dict[Feed, dict[str, list[str]]] = {}
    canonical_names: dict[tuple[Feed, str], str] = {}
    for source in sorted(
        _column_sources(parsed).collect(), key=lambda row: row.first_seen
    ):
        feed, name = feeds_by_table[source.table_name], source.column_name
        if name is None:
            raise InvalidFieldNameError(
                f"field {source.field_name!r} gives no column name"
            )
        canonical_name = canonical_names.setdefault((feed, name.lower()), name)
        if canonical_name != name and not fold_case:
            raise InvalidFieldNameError(
                f"columns {canonical_name} and {name} differ only in case"
            )
        fields_by_column = columns_by_feed.setdefault(feed, {})
        if canonical_name not in feed.leading_columns:
            fields_by_column.setdefault(canonical_name, []).append(source.field_name)
    return columns_by_feed


def build_raw_rows(parsed: DataFrame, feed: Feed, columns: FieldColumns) -> DataFrame:
    """Build a feed's raw table rows. If fields share a column, use the last one in the record."""
    records = filter_by_feeds(parsed, [feed]).select(
        "symbol", EXTRACTED_AT, inline("records")
    )
    return records.withColumn(SOURCE_SERIES, lit(feed.source_series)).select(
        *feed.leading_columns,
        *(
            get_last_value(col("fields"), *fields).alias(name)
            for name, fields in columns.items()
        ),
    )


def preview(parsed: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return, per feed, the number of rows a load would write and a sample of the first row."""
    first_record = get("records", 0)
    sample_column = per_feed(
        lambda feed: "close" if feed.has_bars else feed.required_key
    )
    entries = F.filter(
        map_entries(first_record["fields"]),
        lambda f: column_name(f["key"]) == sample_column,
    )
    first_row = struct(
        col(EXTRACTED_AT).alias("first_extracted_at"),
        "response_id",
        col("symbol").alias("first_symbol"),
        first_record["trade_date"].alias("first_trade_date"),
        restore_numbers(try_element_at(entries, lit(-1))["value"]).alias("first_value"),
    )
    raise_if_malformed = when(
        col("malformed"), raise_error(_malformed_series_message())
    )
    non_empty = parsed.where(raise_if_malformed.otherwise(col("row_count") > 0)).select(
        "table_name", "row_count", first_row.alias("first")
    )

    def summarize_feed(feed: Feed) -> Column:
        matches_feed = col("table_name") == feed.table
        return struct(
            lit(feed.table).alias("table_name"),
            coalesce(F.sum(when(matches_feed, col("row_count"))), lit(0)).alias(
                "row_count"
            ),
            F.min(when(matches_feed, col("first"))).alias("first"),
        )

    return (
        non_empty.agg(array(*map(summarize_feed, feeds)).alias("feeds"))
        .select(inline("feeds"), (array_min("feeds.row_count") > 0).alias("would_load"))
        .select(
            "table_name",
            "row_count",
            "first.first_symbol",
            "first.first_extracted_at",
            "first.first_trade_date",
            "first.first_value",
            "would_load",
        )
    )
