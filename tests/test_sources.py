"""Tests for parsing, stage tables and landing zone files. The malformed inputs are synthetic."""

import csv
import io
import math
from collections import Counter
from contextlib import suppress
from datetime import date

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import awkward
from tests.support import assert_same_rows, column, day, session_settings, create_df
from tickerloom import schemas
from tickerloom.functions.parsing import finite_number, wall_clock_date, whole_number
from tickerloom.plans.news import read_news_files
from tickerloom.sources import tables
from tickerloom.sources.bar_files import ingest_bars
from tickerloom.sources.landing import land_files, read_landed
from tickerloom.sources.tables import (
    MissingColumnError,
    MissingInputError,
    read_table,
    store,
)


def parse_texts(spark, parse, texts):
    return dict(
        create_df(spark, [(text,) for text in texts], "text string")
        .select("text", parse(F.col("text")))
        .collect()
    )


def test_date_parsing_uses_iso_prefix_and_ignores_timezone(spark):
    valid = [
        "2024-01-02",
        "2024-01-02 23:30:00-05:00",
        "2024-01-02T00:00:00+09:00",
        "2024-01-02junk",
    ]
    invalid = [
        "2023-02-30",
        "2024-1-2",
        " 2024-01-02",
        "2024",
        "0000-01-01",
        "02/01/2024",
        "",
        None,
    ]
    expected = {**dict.fromkeys(valid, date(2024, 1, 2)), **dict.fromkeys(invalid)}
    assert parse_texts(spark, wall_clock_date, expected) == expected


def test_fallback_date_formats_are_tried_in_order(spark):
    expected = {
        "02/01/2024": date(2024, 1, 2),
        "01/13/2024": date(2024, 1, 13),
        "2024-03-04": date(2024, 3, 4),
        "x": None,
    }
    assert (
        parse_texts(
            spark,
            lambda text: wall_clock_date(text, ["dd/MM/yyyy", "MM/dd/yyyy"]),
            expected,
        )
        == expected
    )


def test_only_finite_decimal_numbers_are_parsed(spark):
    expected = {
        "1.5": 1.5,
        "-.5": -0.5,
        " 2e3 ": 2000.0,
        **dict.fromkeys(["NaN", "inf", "1e999", "1f", "0x1p3", "-", ""]),
    }
    assert parse_texts(spark, finite_number, expected) == expected


def test_integers_are_parsed_without_precision_loss(spark):
    expected = {
        "1200.0": 1200,
        "1.2e3": 1200,
        str(2**63 - 1): 2**63 - 1,
        **dict.fromkeys(["12.5", "1e30", "NaN", ""]),
    }
    assert parse_texts(spark, whole_number, expected) == expected


@pytest.mark.parametrize("name", ["panel.csv", "panel"])
def test_stage_table_round_trip_and_overwrite(spark, tmp_path, name):
    tickers = [" a ", "", None, "null", 'a,b"c', "a\r\nb", "\\", '\\"', "#", "É"]
    rows = [
        (ticker, day(i), 0.1 + 0.2, None, 5e-324, -1e300, 2**63 - 1)
        for i, ticker in enumerate(tickers)
    ]
    panel = create_df(spark, rows, schemas.PANEL)
    store(panel, str(tmp_path / name))
    assert_same_rows(store(panel, str(tmp_path / name)), panel, tolerance=0)


def test_csv_columns_are_matched_by_header_ignoring_order_and_case(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes(
        "\ufeffClose,TICKER,Extra,Date,Low,High,Open,Volume\r\n4,A,x,2024-01-02 23:30:00-05:00,3,NaN,,12.0\r\n".encode()
    )
    assert read_table(spark, str(path), schemas.PANEL).collect() == [
        ("A", date(2024, 1, 2), None, None, 3.0, 4.0, 12)
    ]


@pytest.mark.parametrize(
    ("title", "is_split"),
    [('Up, "a lot"', True), ("Up,\nagain", False), ("Up\ragain", False)],
)
def test_large_csv_is_split_unless_it_has_multiline_fields(
    spark, tmp_path, monkeypatch, title, is_split
):
    rows = [(i, title if i == 777 else f"Story, number {i}") for i in range(1000)]
    with open(tmp_path / "news.csv", "w", newline="") as file:
        csv.writer(file).writerows([("headline_id", "title"), *rows])
    monkeypatch.setattr(tables, "_CSV_BYTES_PER_TASK", 4096)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        headlines = read_table(
            spark,
            file.name,
            schemas.schema(headline_id=schemas.LONG, title=schemas.STRING),
        )
        assert (
            headlines.select(F.spark_partition_id()).distinct().count() > 1
        ) == is_split
        assert sorted(headlines.collect()) == rows


def test_error_message_names_missing_table_or_column(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        read_table(spark, str(tmp_path / "nowhere"), schemas.PANEL)
    (tmp_path / "short.csv").write_text("Date,Ticker,Open,High,Low,Close\n")
    with pytest.raises(MissingColumnError, match="lacks volume"):
        read_table(spark, str(tmp_path / "short.csv"), schemas.PANEL)
    panel = read_table(
        spark, str(tmp_path / "short.csv"), schemas.PANEL, optional=["volume"]
    )
    assert panel.columns == schemas.PANEL.names


def test_landed_files_preserve_id_label_and_content(spark, tmp_path):
    labels = ["A", "_a b", "../x", "1_%41+*:", "", "x.gz", "%", "L" * 200, "株\n" * 100]
    rows = [(i - 1, label, f"\ufeff{i}\r\né") for i, label in enumerate(labels)]
    files = create_df(spark, rows, "file_id long, label string, csv_text string")
    landing_dir = str(tmp_path / "landing zone")
    land_files(files, landing_dir, F.col("label"))
    land_files(files, landing_dir, F.col("label"))
    assert_same_rows(read_landed(spark, landing_dir), files)


def test_ingest_bars_filters_ticker_files_by_universe_and_date_range(spark, tmp_path):
    for ticker in ("BRK-B", "OTHER"):
        (tmp_path / f"{ticker}.csv").write_text(
            "Date,Close\n2021-01-01,1\n2021-01-02,2\n2021-01-03,3\n"
        )
    universe = create_df(spark, [("BRK-B",), ("BRK-B",)], "ticker string")
    bars = ingest_bars(
        read_landed(spark, str(tmp_path)), universe, start=day(1), end=day(2)
    )
    assert bars.collect() == [(0, "BRK-B", day(1), None, None, None, 2.0, None, 2)]


CSV_FIELD_STRATEGY = st.text(alphabet='a ,"\\\r\n\t#é📈\u2028', max_size=8)
CSV_FILE_STRATEGY = st.tuples(
    st.permutations(["Date", "TITLE", "other"]),
    st.lists(
        st.fixed_dictionaries(
            {
                "Date": CSV_FIELD_STRATEGY,
                "TITLE": CSV_FIELD_STRATEGY,
                "other": CSV_FIELD_STRATEGY,
            }
        ),
        max_size=6,
    ),
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    st.sampled_from(["", "\ufeff"]),
)


def test_read_news_files_matches_python_csv_module(spark, awkward_dir):
    expected = Counter()
    for file_id, _, text in awkward.build_tables()["news_files"]:
        for record in csv.DictReader(
            io.StringIO(text.removeprefix("\ufeff"), newline="")
        ):
            fields = {name.lower(): value or None for name, value in record.items()}
            if "title" in fields:
                news_date = None
                with suppress(TypeError, ValueError):
                    news_date = date.fromisoformat(fields["date"][:10])
                expected[file_id, fields["date"], news_date, fields["title"]] += 1
    assert Counter(read_news_files(spark, awkward_dir).collect()) == expected


def test_csv_round_trip_preserves_infinities(spark, tmp_path):
    values = create_df(spark, [(math.inf,), (-math.inf,)], "value double")
    assert_same_rows(store(values, str(tmp_path / "values.csv")), values)
