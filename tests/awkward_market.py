"""A small synthetic market dataset dense in edge cases.

It has ties, nulls, deliberately corrupted text and JSON, late corrections, and one skewed symbol
that holds over a third of the daily rows.
"""

from __future__ import annotations

import itertools
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from quotemart.sources.feeds import DAILY, OVERVIEW, WEEKLY
from tests.builders import (
    utc_datetime,
    price_body,
    price_row,
    profile_fields,
    profile_row,
    response_row,
    weekdays,
    write_inputs,
)

SESSIONS = weekdays(150, start="2025-12-01")
SOUND = ("SOUND", "TWIN", "SPLIT", "FLAT")
FAULTY_SYMBOLS = ("HOT", "hot", "HOT ", "ZERO", "HUGE", "ÉTÉ", "𝔸", "FUND")

EDGE_CASE_NUMBERS = (
    None,
    "",
    "None",
    "NaN",
    "12,5",
    "\t7",
    " 8.5 ",
    "1e1",
    "-3",
    "0",
    "1" * 25,
)
EDGE_CASE_VOLUMES = (None, "", "1.0", "-5", "+7", " 12 ", "9" * 20, "5000000000")
EDGE_CASE_DATES = (
    "",
    "2026-02-30",
    "2026-03",
    "2026/03/04",
    "2026-03-04 16:00:00",
    "2026-03-07",
)


def _generate_closes(rng: random.Random) -> dict[str, dict[date, float]]:
    market_returns = [rng.gauss(0, 0.01) for _ in SESSIONS]
    closes = {}
    for symbol in (*SOUND, *FAULTY_SYMBOLS):
        price = 4e15 if symbol == "HUGE" else rng.uniform(5, 200)
        noise = 0.002 if symbol in ("SOUND", "TWIN") else 0.02
        closes[symbol] = {}
        for i, (session, market_return) in enumerate(zip(SESSIONS, market_returns)):
            price *= 1 if symbol == "FLAT" else 1 + market_return + rng.gauss(0, noise)
            price *= {70: 0.25, 120: 2}.get(i, 1) if symbol == "SPLIT" else 1
            closes[symbol][session] = 0 if symbol == "ZERO" and 40 < i < 85 else price
        if symbol in FAULTY_SYMBOLS:
            gap_start = rng.randrange(5, 130)
            for session in SESSIONS[gap_start : gap_start + rng.randrange(1, 9)]:
                del closes[symbol][session]
    return closes


def _generate_extract(
    rng: random.Random, symbol: str, closes: dict, extracted_at: datetime
) -> list[dict]:
    rows = []
    for session in [d for d in closes if d <= extracted_at.date()][-100:]:
        close = closes[session]
        high_low = {"high": f"{close * 1.01:.4f}", "low": f"{close * 0.99:.10f}"}
        row = price_row(symbol, session, f"{close:.4f}", extracted_at, **high_low)
        fault = rng.randrange(60) if symbol in FAULTY_SYMBOLS else None
        if fault == 0:
            row[rng.choice(("open", "high", "low", "close"))] = rng.choice(
                EDGE_CASE_NUMBERS
            )
        elif fault == 1:
            row["volume"] = rng.choice(EDGE_CASE_VOLUMES)
        elif fault == 2:
            row["trade_date"] = rng.choice(EDGE_CASE_DATES)
        elif fault == 3:
            rows.append(row | {"close": rng.choice((None, f"{close * 1.005:.4f}"))})
        elif fault == 4:
            row["close"] = rng.choice((None, f"{close * 0.995:.2f}"))
        rows += [row] * (2 if fault == 5 else 1)
    return rows


def _generate_daily_rows(rng: random.Random, closes: dict) -> list[dict]:
    run_times = [
        utc_datetime(text)
        for text in ("2025-12-20", "2026-03-20", "2026-06-23 21:00", "2026-06-25")
    ]
    rows = []
    for symbol, symbol_closes in closes.items():
        extract_times = (
            run_times[symbol == "FUND" :: 2]
            if symbol in ("FUND", "hot")
            else run_times.copy()
        )
        extract_times += [] if symbol == "hot" else [utc_datetime("2026-06-26 23:30")]
        if symbol == "HOT":
            extract_times += [
                run_times[2] - timedelta(minutes=1.45**n) for n in range(32)
            ]
        for extracted_at in extract_times:
            rows += _generate_extract(rng, symbol, symbol_closes, extracted_at)
    rows.append(price_row("ÉTÉ", "2026-06-24", 50, utc_datetime("2026-06-23 23:59")))
    rows.append(price_row("ÉTÉ", "2025-11-28", None, run_times[0]))
    duplicate_extract = _generate_extract(rng, "TWIN", closes["TWIN"], run_times[1])
    return rows + duplicate_extract + _generate_extreme_rows(rng)


def _generate_extreme_rows(rng: random.Random) -> list[dict]:
    """Generate rows with an empty symbol and boundary values for dates, prices and volumes."""
    max_price = "9999999999999999999.999999999"
    return [
        price_row(
            "",
            session,
            rng.choice((max_price, f"-{max_price}", "1e-9")),
            volume=str(2**63 - 1),
        )
        for session in ("0001-01-01", "1582-10-10", *SESSIONS[:60])
    ]


def _generate_weekly_rows(rng: random.Random, closes: dict) -> list[dict]:
    rows = []
    for symbol in ("SOUND", "FLAT", "HOT", "ZERO"):
        for extracted_at in (
            utc_datetime("2026-03-18 22:00"),
            utc_datetime("2026-06-08 22:00"),
        ):
            earlier_closes = {
                SESSIONS[4] - timedelta(weeks=n): 20.0 + n % 7 for n in range(60, 0, -1)
            }
            daily = closes[symbol]
            weekly_closes = {
                d: daily[d]
                for d in daily
                if d.weekday() == 4 or d == extracted_at.date()
            }
            rows += _generate_extract(
                rng, symbol, earlier_closes | weekly_closes, extracted_at
            )
    return [row | {"_source_series": WEEKLY.source_series} for row in rows]


def _generate_profile_rows(rng: random.Random) -> list[dict]:
    rows = [
        profile_row(symbol, utc_datetime("2025-12-15"), Sector="TECHNOLOGY")
        for symbol in SOUND
    ]
    rows.append(
        profile_row("SOUND", utc_datetime("2026-03-02 20:00"), Sector="Healthcare")
    )
    rows.append(profile_row("", utc_datetime("1969-12-31 23:59:59.5")))
    rows.append(profile_row("UNPRICED", MarketCapitalization="-"))
    for symbol in FAULTY_SYMBOLS[:-1]:
        for _ in range(60 if symbol == "HOT" else 5):
            offset = timedelta(
                days=rng.choice((0, 1, 90, 180)), hours=rng.randrange(14)
            )
            row = profile_row(
                symbol,
                utc_datetime("2025-12-24 16:00") + offset,
                Sector=rng.choice(("TECHNOLOGY",) * 5 + (None, "", "ENERGY ")),
                Currency=rng.choice(("USD",) * 6 + ("EUR", None)),
                MarketCapitalization=rng.choice(
                    ("9e9", "9000000000") * 4 + (None, "None", "0")
                ),
                Description=rng.choice(
                    (None, "Builds turbines.", "Line one\nline two")
                ),
            )
            rows.append(row)
    ratios = itertools.cycle(("12.5", "None", "-3", " 1.25e1 ", None, "0", "12.51"))
    return [
        row | {"PERatio": next(ratios), "ProfitMargin": next(ratios)} for row in rows
    ]


def _generate_responses(rng: random.Random, closes: dict) -> list[dict]:
    invalid_bodies = (
        None,
        "",
        "<html>",
        "[1]",
        "{}",
        '{"Note": null}',
        '{"b": 1, "a": 2}',
        '{"a": ',
    )
    rows = []
    extracted_at = utc_datetime("2026-06-29 22:59:30")
    for i, symbol in enumerate(list(closes) * 2):
        recent_closes = {"2026-06-29": 10 + i, "2026-06-26": 11, "2026-04-01": 12}
        unexpected_field = {" 6. Größe (%) ": i} if i % 5 == 0 else {}
        bodies = {
            DAILY: price_body(recent_closes, **unexpected_field),
            WEEKLY: price_body(recent_closes if i % 4 else {}, WEEKLY),
            OVERVIEW: {
                "Symbol": symbol,
                **profile_fields(symbol, Industry=None),
                **unexpected_field,
            },
        }
        for feed, body in bodies.items():
            extracted_at += timedelta(seconds=rng.choice((0, 2, 5, 5.000001)))
            text = json.dumps(body, indent=rng.choice((None, 2)))
            row = response_row(
                feed,
                (
                    rng.choice((*invalid_bodies, text + "}"))
                    if rng.random() < 0.3
                    else text
                ),
                symbol,
                run_id=i // 2,
                http_status=rng.choice((200,) * 12 + (503, None)),
                function=rng.choice((feed.function,) * 20 + ("QUOTE",)),
                _extracted_at=extracted_at,
            )
            rows += [row] * rng.choice((1, 1, 1, 2))
    return rows


def write_edge_case_market(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    closes = _generate_closes(rng)
    tables = (
        _generate_daily_rows(rng, closes),
        _generate_weekly_rows(rng, closes),
        _generate_profile_rows(rng),
        _generate_responses(rng, closes),
    )
    for rows in tables:
        rng.shuffle(rows)
    write_inputs(output_dir, *tables)
