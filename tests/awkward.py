"""A small market dataset of mostly edge cases. All tickers, prices and headlines are synthetic."""

import csv
import io
import math
from datetime import date, datetime, time, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from tests.support import create_arrow_table, make_raw_bar
from tickerloom.sources.inputs import INPUT_SCHEMAS, input_path

# Long enough for two default folds, and extends past the end of the news period.
CALENDAR_DATES = [
    date(2023, 5, 20) + timedelta(days=day_index) for day_index in range(592)
]

LEXICON = {
    "strong": 2.0,
    "weak": -2.0,
    "good": 1.5,
    "great": 3.0,
    "awful": -3.0,
    "naïve": -1.0,
    "first-rate": 1.3,
}
EDGE_CASE_LEXICON = {
    "broken": math.nan,
    "endless": math.inf,
    "plain": 0.0,
    "404": -1.1,
    "but": 0.1,
    "SOS": -1.6,
    ":)": 0.9,
}
MODIFIERS = {
    "very": "booster",
    "slightly": "dampener",
    "not": "negator",
    "don't": "negator",
    "ever": "unknown",
}


def write(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), schema),
            input_path(str(output_dir), name),
        )
    return str(output_dir)


def build_tables() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(7)
    closes = _generate_close_prices(rng)
    headlines = _generate_headlines(rng)
    return {
        "raw_bars": _generate_raw_bars(rng, closes),
        "bar_files": _generate_bar_files(),
        "watchlists": _generate_watchlists(list(closes)),
        "model_scores": _generate_model_scores(rng, list(closes)),
        "headlines": headlines,
        "news_files": _generate_news_files(headlines),
        "sentiment_lexicon": list({**LEXICON, **EDGE_CASE_LEXICON}.items()),
        "sentiment_modifiers": list(MODIFIERS.items()),
    }


def _ingestion_timestamp(day_index: int, delay_days: int = 0) -> datetime:
    return datetime.combine(CALENDAR_DATES[day_index], time(22)) + timedelta(
        days=int(delay_days)
    )


def _generate_close_prices(
    rng: np.random.Generator,
) -> dict[str, dict[int, float | None]]:
    market_returns = rng.normal(0, 0.01, len(CALENDAR_DATES))

    def simulate_prices(
        idiosyncratic_vol: float, start: int = 0, stop: int = len(CALENDAR_DATES)
    ) -> dict[int, float | None]:
        prices = 40 * np.exp(
            np.cumsum(
                market_returns + rng.normal(0, idiosyncratic_vol, len(CALENDAR_DATES))
            )
        )
        return {day_index: float(prices[day_index]) for day_index in range(start, stop)}

    closes = {
        ticker: simulate_prices(0.004) for ticker in ("AAA", "aaa", " AAA ", "B-B")
    }
    closes |= {
        ticker: simulate_prices(0.02)
        for ticker in ('a,b"c', "É/%+", "", "*", "NOOPEN", "NOVOLUME", "line\nbreak")
    }
    return closes | {
        "TWIN": dict(closes["AAA"]),
        "FLAT": dict.fromkeys(range(200), 0.1),
        "RISING": {day_index: 5 + day_index**1.1 / 50 for day_index in range(90)},
        "HALTED": simulate_prices(0.02) | dict.fromkeys(range(95, 190)),
        "INHALT": simulate_prices(0.02, 100, 180),
        "NEGATIVE": simulate_prices(0.02) | {50: 0.0, 300: -1.0},
        "EARLY": simulate_prices(0.02, 0, 70),
        "LATE": simulate_prices(0.02, 530),
        "ONE": {7: 3.0},
        "TWO": {7: 3.0, 9: 2.0},
        "NOCLOSE": dict.fromkeys(range(30)),
    }


def _generate_raw_bars(
    rng: np.random.Generator, closes: dict[str, dict[int, float | None]]
) -> list[tuple]:
    rows = []

    def append_bar(
        ticker: str | None, date_str: str | None, close: float | None, **fields: object
    ) -> None:
        rows.append(make_raw_bar(len(rows), ticker, date_str, close, **fields))

    for ticker, series in closes.items():
        for day_index, close in series.items():
            if ticker in ("B-B", "*") and day_index % 41 in (3, 4):
                continue
            date_str = f"{CALENDAR_DATES[day_index]}{rng.choice(['', ' 23:30:00-05:00', 'T00:00:00+09:00'])}"
            volume = (
                None
                if ticker == "NOVOLUME" or day_index % 29 == 0
                else int(rng.integers(2**33))
            )
            open_price = (
                rng.choice([math.nan, math.inf])
                if ticker == "NOOPEN" or day_index % 31 == 5
                else close
            )
            delay_days = 90 if rng.random() < 0.02 else 0
            append_bar(
                ticker,
                date_str,
                close,
                volume=volume,
                loaded_at=_ingestion_timestamp(day_index, delay_days),
                open_price=open_price,
            )

    # A restatement, a late retraction of the first close, and a newer version that arrives before the older one.
    append_bar(
        "aaa", str(CALENDAR_DATES[200]), 55.0, loaded_at=_ingestion_timestamp(580)
    )
    append_bar(
        "B-B",
        str(CALENDAR_DATES[0]),
        None,
        high_price=99.0,
        loaded_at=_ingestion_timestamp(585),
    )
    append_bar("*", str(CALENDAR_DATES[560]), 41.0, loaded_at=_ingestion_timestamp(10))
    for date_str in (
        None,
        "",
        "n/a",
        "2023-02-30",
        "31/12/2023",
        " 2023-06-01",
        "2023-6-1",
    ):
        append_bar("AAA", date_str, 1.0)
    append_bar(None, str(CALENDAR_DATES[3]), 1.0)
    append_bar("UNDATED", "n/a", 1.0)
    return rows + rows[::50]


def _generate_bar_files() -> list[tuple]:
    header = "Date,Open,High,Low,Close,Volume\n"
    files = [
        (
            "AAA",
            header
            + "2023-06-01,1,2,0.5,1.5,1200.0\n2023-06-01,1,2,0.5,1.25,12.5\n\n2025-01-01,1,1,1,1,1\n2024-12-31,1",
        ),
        (
            "AAA",
            "Price,Close,Volume,Open\r\nTicker,AAA,AAA,AAA\r\nDate,,,\r\n2023-06-02 23:30:00-05:00,7,1e3,NaN\r\n",
        ),
        (
            "AAA",
            header
            + "2023-06-02,null,-,inf,8,\n2019-12-31,1,1,1,1,1\n2023-02-30,1,1,1,1,1\n",
        ),
        ("HALTED", "Date,Adj Close,Close\n2023-09-20,3,33.5\n"),
        ("NOCLOSE", header + "2023-06-10,,,,4,5\n"),
        ("É/%+", header + "2020-01-01,1,1,1,1,5000000000\n"),
        (" AAA ", header + "2020-01-01,2,2,2,2,2\n"),
        ("", header + "2020-01-02,3,3,3,3,3\n"),
        ("NEW", header + "2024-03-01,1,2,1,2,3\n"),
        ("UNLISTED", header + "2024-03-01,1,2,1,2,3\n"),
        ("TWIN", ""),
        ("TWIN", header),
        ("TWIN", "request limit reached, try again later\n"),
    ]
    return [
        (file_id, ticker, _ingestion_timestamp(file_id * 7 % 13), content)
        for file_id, (ticker, content) in enumerate(files)
    ]


def _generate_watchlists(tickers: list[str]) -> list[tuple]:
    watchlists = [
        [*tickers, "NEW"],
        ["AAA", "AAA", "aaa", None, "HALTED", "INHALT", "unknown"],
        ["ONE"],
        [None],
        ["EARLY", "LATE"],
    ]
    return [
        (watchlist_id, ticker)
        for watchlist_id, members in enumerate(watchlists)
        for ticker in members
    ]


def _generate_model_scores(rng: np.random.Generator, tickers: list[str]) -> list[tuple]:
    rows = []
    for day_index in [*range(10, 260), *range(570, len(CALENDAR_DATES))]:
        for ticker in [*tickers, "unknown", None][: 3 if day_index % 37 == 0 else None]:
            default_prediction = (
                round(rng.normal(), 1)
                if rng.random() > 0.05
                else rng.choice([math.nan, -math.inf])
            )
            prediction = {40: 0.5, 41: None}.get(day_index, default_prediction)
            rows.append(
                (
                    len(rows),
                    CALENDAR_DATES[day_index],
                    ticker,
                    prediction,
                    _ingestion_timestamp(day_index),
                )
            )
    for _, day, ticker, _, scored_at in rows[::23]:
        revised_prediction = None if len(rows) % 2 else -9.0
        rows.append(
            (
                len(rows),
                day,
                ticker,
                revised_prediction,
                scored_at + timedelta(days=int(rng.integers(-200, 300))),
            )
        )
    return [*rows, (len(rows), None, "AAA", 1.0, _ingestion_timestamp(0)), *rows[::40]]


def _generate_headlines(rng: np.random.Generator) -> list[tuple]:
    vocabulary = [
        *LEXICON,
        *EDGE_CASE_LEXICON,
        *MODIFIERS,
        "shares",
        "look",
        "BUT",
        "WEAK",
        '"good",',
        "--",
        "📈",
        "good\u00a0news",
    ]
    headlines = []
    for day_index in range(0, len(CALENDAR_DATES)):
        for _ in range(0 if day_index % 11 == 0 else rng.integers(1, 4)):
            words = rng.choice(vocabulary, rng.integers(1, 9))
            title = rng.choice([" ", " ", "\t", "\n"]).join(words) + rng.choice(
                ["", "", "!", "!!!!!", "??", "????"]
            )
            headlines.append(
                (
                    day_index,
                    str(CALENDAR_DATES[day_index]),
                    title.upper() if rng.random() < 0.1 else title,
                )
            )
    headlines += headlines[::9] + [
        (5, str(CALENDAR_DATES[5]), title)
        for title in (None, "", " ", "!!!", "good " * 4000 + "but awful")
    ]
    headlines += [
        (5, date_str, "great")
        for date_str in (None, "yesterday", "2020-01-30", "2020-01-31T23:00:00-05:00")
    ]
    outlets = ["Wire", "wire", None, ""]
    return [
        (
            row_id,
            date_str,
            title,
            outlets[row_id % 4],
            _ingestion_timestamp(day_index, 45 if row_id % 17 == 0 else row_id % 3),
        )
        for row_id, (day_index, date_str, title) in enumerate(headlines)
    ]


def _generate_news_files(headlines: list[tuple]) -> list[tuple]:
    archive_buffer = io.StringIO()
    csv.writer(archive_buffer).writerows(
        [
            ("TITLE", "Outlet", "date"),
            *((row[2], "Wire", row[1]) for row in headlines[:20]),
        ]
    )
    new_headlines_csv = (
        f'\ufeffDate,Title\n{CALENDAR_DATES[0]},"very good, ""great"" even"\n\n'
        f"{CALENDAR_DATES[11]},not good\n2020-02-01,awful\n{CALENDAR_DATES[3]},weak\n"
    )
    file_contents = [
        archive_buffer.getvalue(),
        new_headlines_csv,
        new_headlines_csv,
        "Date,Teaser\n2024-01-01,good\n",
        "Date,Title\n",
        "",
        "Date,Title\n2019-01-01,good\n,\n",
    ]
    return [
        (file_id, _ingestion_timestamp(file_id), content)
        for file_id, content in enumerate(file_contents)
    ]
