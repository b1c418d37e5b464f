"""Strict parsers for the string columns in raw tables.

Spark's casts alone are too lenient for price data: they accept ``2026-01`` as a date and ignore
tabs around numbers. Each parser validates the format first and returns null if it doesn't match.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from quotemart.schemas import MONEY

_DIGITS_AND_POINT = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_DECIMAL = rf"^ *{_DIGITS_AND_POINT} *\z"
_SCIENTIFIC = rf"^ *{_DIGITS_AND_POINT}[eE][+-]?[0-9]+ *\z"
_INTEGER = r"^ *[+-]?[0-9]++ *\z"
_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NON_LEAP_MONTH_DAY = (
    r"(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
)


def _parse_money_sql(text: str) -> str:
    """Return SQL that parses a decimal with optional sign and exponent (scale 9, HALF_UP)."""
    decimal_cast = f"try_cast({text} AS {MONEY.simpleString()})"
    # Rescaling a value like 1e-99999999 would stall a task for minutes, so check magnitude first.
    magnitude = f"abs(try_cast({text} AS double))"
    scientific = f"CASE WHEN {magnitude} < 1e-10 THEN 0 WHEN {magnitude} < 1e20 THEN {decimal_cast} END"
    return (
        f"CASE WHEN {text} RLIKE r'{_DECIMAL}' THEN {decimal_cast} "
        f"WHEN {text} RLIKE r'{_SCIENTIFIC}' THEN {scientific} END"
    )


def _parse_count_sql(text: str) -> str:
    """Return SQL that parses an optionally signed 64-bit integer."""
    return f"CASE WHEN {text} RLIKE r'{_INTEGER}' THEN try_cast({text} AS bigint) END"


def _parse_date_sql(text: str) -> str:
    """Return SQL that parses a valid calendar date in strict YYYY-MM-DD format."""
    return f"CASE WHEN {text} RLIKE r'{_ISO_DATE}' THEN try_cast({text} AS date) END"


@dataclass(frozen=True)
class TextParser:
    """Parser that converts raw strings to one data type.

    ``sql`` builds the parse expression from a column name. It returns a SQL string so that stored
    views can reuse it. ``everyday`` is a fast-path regex for common formats that always parse,
    which lets a scan for invalid values skip the cast on nearly every row.
    """

    sql: Callable[[str], str]
    everyday: str

    def parse(self, column: str) -> Column:
        return expr(self.sql(column))


MONEY_PARSER = TextParser(_parse_money_sql, r"[0-9]{1,18}+(?:\.[0-9]*+)?+")
COUNT_PARSER = TextParser(_parse_count_sql, r"[0-9]{1,18}+")
DATE_PARSER = TextParser(_parse_date_sql, r"[12][0-9]{3}-" + _NON_LEAP_MONTH_DAY)
