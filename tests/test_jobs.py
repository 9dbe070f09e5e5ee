"""End-to-end tests that run the pipeline jobs through the CLI."""

import inspect
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pytest import approx
from tests.support import column, day, create_panel_df, generate_random_walks
from tickerloom import schemas
from tickerloom.cli import build_parser, build_job_kwargs, main
from tickerloom.jobs.reporting import read_report
from tickerloom.operators.features import feature_matrix
from tickerloom.sources.tables import read_table, write_table


def run_cli(*args):
    main([str(arg) for arg in args])


def list_parquet_files(directory) -> set[Path]:
    return set(Path(directory).glob("**/*.parquet"))


@pytest.fixture(scope="module")
def finished_run(spark, awkward_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("run")
    run_cli("run", awkward_dir, output_dir, "--trees", 5, "--max-depth", 3)
    return str(output_dir)


def test_clean_panel_is_sorted_by_ticker_and_date(finished_run):
    files = sorted(list_parquet_files(f"{finished_run}/clean_panel"))
    keys = [
        (row["ticker"], row["trade_date"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert keys == sorted(keys)


def test_pipeline_runs_end_to_end_with_csv_files(spark, tmp_path):
    (tmp_path / "downloads").mkdir()
    for ticker, closes in generate_random_walks(7, 60).items():
        lines = [
            f"{day(i)} 00:00:00-05:00,{close},{close},{close},{close},{100 + i}"
            for i, close in enumerate(closes)
        ]
        (tmp_path / "downloads" / f"{ticker}.csv").write_text(
            "\n".join(["Date,Open,High,Low,Close,Volume", *lines])
        )
    # The headlines and word lists are synthetic test data.
    (tmp_path / "news.csv").write_text(
        "Title,Date\n"
        + "".join(f'"Up, {"not " * (i % 2)}good",{day(i)}\n' for i in range(60))
    )
    (tmp_path / "lexicon.csv").write_text("token,valence\ngood,2\n")
    (tmp_path / "modifiers.csv").write_text("token,kind\nnot,negator\n")

    def get_csv_paths(*names):
        return [tmp_path / f"{name}.csv" for name in names]

    run_cli(
        "collect",
        tmp_path / "downloads",
        *get_csv_paths("raw"),
        "--tickers",
        *(f"T00{i}" for i in range(6)),
        "--end",
        day(55),
    )
    run_cli("clean", *get_csv_paths("raw", "panel"))
    run_cli(
        "sentiment",
        *get_csv_paths("news", "lexicon", "modifiers", "sentiment"),
        "--start",
        day(10),
    )
    run_cli("features", *get_csv_paths("panel", "sentiment", "features"))
    run_cli(
        "train",
        *get_csv_paths("features", "predictions"),
        "--trees",
        3,
        "--lookback",
        25,
        "--min-leaf-rows",
        5,
    )
    run_cli(
        "report",
        *get_csv_paths("predictions", "portfolio"),
        tmp_path / "report",
        "--capital",
        1000,
    )

    sentiment = read_table(
        spark, str(tmp_path / "sentiment.csv"), schemas.DAILY_SENTIMENT
    )
    assert set(column(sentiment, "macro_sentiment")) == {0.4588, -0.357}
    portfolio = pd.concat(map(pd.read_csv, (tmp_path / "portfolio.csv").glob("*.csv")))
    assert portfolio.trade_date.tolist() == [str(day(i)) for i in range(45, 54)]
    pnl = (
        pd.read_parquet(tmp_path / "report" / "comparison")
        .set_index("metric")
        .strategy["pnl"]
    )
    assert pnl == approx(1000 * (portfolio.strategy_equity.iloc[-1] - 1))


def test_collect_compacts_small_downloads_into_one_file(spark, tmp_path):
    (tmp_path / "downloads").mkdir()
    for i in range(100):
        (tmp_path / "downloads" / f"T{i}.csv").write_text("Date,Close\n2021-01-01,1\n")
    run_cli("collect", tmp_path / "downloads", tmp_path / "raw")
    assert [
        len(pq.read_table(file)) for file in list_parquet_files(tmp_path / "raw")
    ] == [100]


def test_sentiment_supports_vader_lexicon_and_custom_date_formats(spark, tmp_path):
    # The headlines and ratings are synthetic test data.
    titles = ["good", "good", "good", "isn't good", "very good"]
    (tmp_path / "news.csv").write_text(
        "Title,Date\n"
        + "".join(f"{title},01/{i + 1:02}/2021\n" for i, title in enumerate(titles))
    )
    (tmp_path / "lexicon.txt").write_text(
        '"(\t-1.0\t0.5\t[-1, -1]\ngood\t1.0\t0.5\t[1, 1]\ngood\t3.0\t0.5\t[3, 3]\n'
    )
    output_path = str(tmp_path / "signal")
    run_cli(
        "sentiment",
        tmp_path / "news.csv",
        tmp_path / "lexicon.txt",
        output_path,
        "--date-formats",
        "MM/dd/yyyy",
    )
    assert column(spark.read.parquet(output_path), "macro_sentiment") == [
        0.4588,
        -0.357,
        0.5095,
    ]
    assert read_report(spark, output_path)["rows_after_period_filter"] == 5


def test_clean_accepts_export_without_ids_or_volume(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(
        "Date,Close,High,Low,Open,Ticker\n"
        + "2024-01-02,1,1,1,1,A\n" * 2
        + "2024-01-03,,,,,A\n"
    )
    run_cli("clean", tmp_path / "raw.csv", tmp_path / "panel")
    assert sorted(spark.read.parquet(str(tmp_path / "panel")).collect()) == [
        ("A", date(2024, 1, day_of_month), 1, 1, 1, 1, 0) for day_of_month in (2, 3)
    ]


def test_missing_input_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="There is no table at .*features"):
        run_cli("train", tmp_path / "features", tmp_path / "predictions")


def test_rejects_output_path_containing_input_or_unrelated_files(spark, tmp_path):
    write_table(create_panel_df(spark, {"A": [1, 2]}), str(tmp_path / "panel"))
    unrelated_file = tmp_path / "papers" / "notes.csv"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    for output_path in (
        f"{tmp_path}/panel/",
        tmp_path,
        unrelated_file.parent,
        unrelated_file,
    ):
        with pytest.raises(SystemExit, match="Choose another output path"):
            run_cli("export", tmp_path / "panel", output_path)
    assert (
        unrelated_file.read_text() == "keep"
        and len(pq.read_table(tmp_path / "panel")) == 2
    )


def test_clean_supports_custom_date_formats(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(
        "Date,Close,High,Low,Open,Ticker\n01/02/2024,1,1,1,1,A\n13/02/2024,1,1,1,1,A\n"
    )
    run_cli(
        "clean",
        tmp_path / "raw.csv",
        tmp_path / "panel",
        "--date-formats",
        "MM/dd/yyyy",
    )
    assert pq.read_table(tmp_path / "panel")["trade_date"].to_pylist() == [
        date(2024, 1, 2)
    ]
    assert read_report(spark, str(tmp_path / "panel"))["rejected_rows"] == {
        "unreadable_date": 1
    }


@pytest.mark.parametrize("job", ["collect", "collect-news"])
def test_report_counts_unusable_files_including_empty_files(spark, tmp_path, job):
    (tmp_path / "landed").mkdir()
    for file_id, text in enumerate(
        ["Date,Close,Title\n2021-01-01,1,x", "", *["date,close\n2021-01-01,1"] * 24]
    ):
        (tmp_path / "landed" / f"{file_id}_A%2FB C.csv").write_text(text)
    run_cli(job, tmp_path / "landed", tmp_path / "output")
    unusable = read_report(spark, str(tmp_path / "output"))["unusable_files"]
    assert (
        unusable["total"] == len(pq.read_table(unusable["table"])) == 25
        and unusable["first"][0]["file_id"] == 1
    )


def test_study_outputs_one_column_per_selected_ticker(finished_run, tmp_path):
    run_cli(
        "study", f"{finished_run}/clean_panel", tmp_path, "--tickers", "AAA", "LATE"
    )
    assert set(pd.read_parquet(tmp_path / "return_moments").ticker) == {
        "AAA",
        "LATE",
        "*",
    }
    assert pq.read_table(tmp_path / "return_matrix").column_names == [
        "trade_date",
        "AAA",
        "LATE",
    ]


def test_import_infers_date_format_per_file(spark, tmp_path):
    exports = {
        "ambiguous": ["01/02/2024,1"],
        "day_first": [
            "03/01/2024 23:30-05:00,",
            "13/01/2024,3",
            "01/14/2024,9",
            "15/01/2024,4",
        ],
        "named": ["16-Jan-2024,5", "30-Feb-2024,9"],
    }
    paths = [tmp_path / f"{name}.csv" for name in exports]
    for path, lines in zip(paths, exports.values()):
        path.write_text(
            "Date,Close,High,Low,Open,Ticker\n"
            + "".join(f"{line},,,,A\n" for line in lines)
        )
    run_cli("import", *paths, tmp_path / "panel")
    actual = pd.read_parquet(tmp_path / "panel")
    assert [
        (row.trade_date.day, row.close_price, row.export_no)
        for row in actual.itertuples()
    ] == [(2, 1, 0), (3, 1, 1), (13, 3, 1), (15, 4, 1), (16, 5, 2)]
    report = read_report(spark, str(tmp_path / "panel"))
    assert list(report["date_formats"].values()) == [
        "MM/DD/YYYY",
        "DD/MM/YYYY",
        "DD-Mon-YYYY",
    ]
    assert report["rejected_rows"] == {"unreadable_date": 2}


def test_writes_one_matrix_per_universe_with_ticker_columns(spark, tmp_path):
    write_table(
        create_panel_df(spark, {"A": [1, 2, 4], "a": [1, 3], 'B,"': [5, 5, 5]}),
        str(tmp_path / "panel"),
    )
    (tmp_path / "lists.csv").write_text(
        'list_id,ticker\n1,a\n1,A\n1,unknown\n2,"B,"""\n'
    )
    run_cli("universes", tmp_path / "panel", tmp_path / "lists.csv", tmp_path / "study")
    files = sorted(tmp_path.glob("study/matrices/*/*.txt"))
    first, second = (pd.read_csv(file, index_col="trade_date") for file in files)
    assert (list(first), list(second), list(first.index)) == (
        ["A", "a"],
        ['B,"'],
        [str(day(1)), str(day(2))],
    )
    np.testing.assert_allclose(first, np.log([[2, 3], [2, np.nan]]))


def test_sort_panel_output_is_sorted_by_date_and_ticker(awkward_dir, tmp_path):
    run_cli("query", "sort_panel", awkward_dir, "--output-path", tmp_path / "sorted")
    rows = [
        row
        for file in sorted(list_parquet_files(tmp_path))
        for row in pq.read_table(file).to_pylist()
    ]
    assert rows and rows == sorted(
        rows, key=lambda row: (row["trade_date"], row["ticker"])
    )


def test_cli_arguments_match_job_signatures():
    (commands,) = (
        action.choices for action in build_parser()._actions if action.choices
    )
    for parser in commands.values():
        default_args = {
            action.dest: action.default
            for action in parser._actions
            if action.dest != "help"
        }
        inspect.signature(parser.get_default("job")).bind(
            "spark", **build_job_kwargs(default_args)
        )
