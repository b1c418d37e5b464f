import json

import pytest
from pyspark.sql.functions import col, explode, lit

from quotemart.functions.json_text import column_name
from quotemart.operators.responses import (
    discover_columns,
    preview,
    parse_responses,
    parse_accepted_responses,
    validate_responses,
)
from quotemart.sources.feeds import DAILY, OVERVIEW, WEEKLY, select_feeds
from quotemart.sources.inputs import read_raw, read_responses
from tests.builders import (
    DEFAULT_EXTRACTED_AT,
    make_responses_df,
    price_body,
    profile_fields,
    response_row,
    to_sorted_tuples,
)

VALID_BODY = json.dumps(price_body({"2026-01-05": 10}))

# (column overrides, body, expected status, expected detail). Most of these synthetic cases are invalid by design.
VALIDATION_CASES = [
    ({"function": "QUOTE", "http_status": None}, VALID_BODY, "unknown_function", None),
    ({"http_status": None}, VALID_BODY, "transport_error", None),
    ({"http_status": 503}, VALID_BODY, "http_error", None),
    ({"http_status": 302}, f"\n {VALID_BODY} \n", "accepted", None),
    ({}, None, "not_json", None),
    ({}, "𝔸" * 300, "not_json", "𝔸" * 200),
    *(
        ({}, text, "not_json", text)
        for text in (
            "",
            "null",
            "[{}]",
            '"a"',
            "{'a': 1}",
            '{"a": NaN}',
            '{"a": 1,}',
            "{}{}",
        )
    ),
    *(
        ({}, text, "not_json", text)
        for text in (VALID_BODY[:-1], VALID_BODY[:-30], '{"a": "', '{"a": [')
    ),
    *(
        ({}, VALID_BODY + tail, "not_json", VALID_BODY + tail)
        for tail in (" x", "]", ",{}", ',{"seal":"1"}]')
    ),
    ({}, '{"Information": "b", "Error Message": "a"}', "api_message", "a"),
    ({}, '{"Information": "b", "Note": null}', "api_message", None),
    (
        {},
        VALID_BODY[:-1] + ', "Note": "x", "Note": {"y": 1}}',
        "api_message",
        '{"y":1}',
    ),
    ({}, " { } ", "empty", None),
    ({}, '{"b": {"Note": 1}, "a": 1, "b": 2, "Z": 3}', "missing_key", "Z,a,b"),
    ({}, '{"Time Series (Daily)": {}}', "accepted", None),
]


def make_daily_response(series_json: str, **overrides) -> dict:
    return response_row(
        DAILY, f'{{"{DAILY.required_key}": {series_json}}}', **overrides
    )


def test_validation_reports_first_matching_rejection_reason(spark):
    rows = [
        response_row(DAILY, body, **overrides)
        for overrides, body, _, _ in VALIDATION_CASES
    ]
    actual = to_sorted_tuples(
        validate_responses(make_responses_df(spark, rows)),
        "response_id",
        "status",
        "detail",
    )
    assert [row[1:] for row in actual] == [case[2:] for case in VALIDATION_CASES]


def test_accepted_responses_are_parsed_without_revalidation(spark):
    profile = response_row(OVERVIEW, {"Symbol": "AAA", **profile_fields("AAA")})
    responses_df = make_responses_df(spark, [response_row(DAILY, VALID_BODY), profile])
    assert to_sorted_tuples(
        parse_accepted_responses(responses_df), "function", "records"
    ) == to_sorted_tuples(parse_responses(responses_df), "function", "records")
    # Only the full-body parse used for validation would detect the trailing characters.
    unvalidated_df = make_responses_df(spark, [response_row(DAILY, f"{VALID_BODY} x")])
    assert to_sorted_tuples(parse_accepted_responses(unvalidated_df), "row_count") == [
        (1,)
    ]


def test_field_names_are_sanitised_to_valid_column_names(spark):
    expected = {
        "1. open": "open",
        " \t12. volume \n": "volume",
        "52WeekHigh": "_52WeekHigh",
        "Market Cap": "Market_Cap",
        "1.5x": "_5x",
        "1. 2. x": "_2__x",
        "a--b": "a__b",
        "é𝔸1": "__1",
        "7.": None,
        " ": None,
    }
    names_df = spark.range(1).select(explode(lit(list(expected))).alias("name"))
    cleaned_once = column_name(col("name"))
    for cleaned in (cleaned_once, column_name(cleaned_once)):
        assert (
            dict(to_sorted_tuples(names_df.select("name", cleaned.alias("cleaned"))))
            == expected
        )


def test_column_discovery_has_no_field_limit(spark):
    body = {"Name": "x"} | {f"f{n}": "1" for n in range(10_100)}
    columns = discover_columns(
        parse_responses(make_responses_df(spark, [response_row(OVERVIEW, body)]))
    )
    assert list(columns[OVERVIEW]) == list(body)


def test_reads_responses_from_json_lines(spark, tmp_path):
    row = response_row(DAILY, VALID_BODY) | {
        "_extracted_at": DEFAULT_EXTRACTED_AT.isoformat()
    }
    (tmp_path / "responses.json").write_text(json.dumps(row))
    responses_df = read_responses(spark, str(tmp_path), "json")
    assert to_sorted_tuples(responses_df, "body", "_extracted_at") == [
        (VALID_BODY, DEFAULT_EXTRACTED_AT)
    ]


def test_select_feeds_resolves_names_and_rejects_empty_or_unknown():
    assert select_feeds("overview", "daily") == (DAILY, OVERVIEW)
    assert select_feeds("all") == (DAILY, WEEKLY, OVERVIEW)
    for names in ((), ("hourly",)):
        with pytest.raises(ValueError):
            select_feeds(*names)
