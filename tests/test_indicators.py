import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.support import (
    assert_same_rows,
    column,
    day,
    create_panel_df,
    generate_random_walks,
    create_df,
)
from tickerloom import schemas
from tickerloom.operators import indicators
from tickerloom.operators.cross_section import cross_sectional_z, rank_target
from tickerloom.operators.features import feature_matrix, feature_names, select_features


def test_indicator_values_and_warm_up_for_rising_prices(spark):
    rows = sorted(
        indicators.all_indicators(create_panel_df(spark, {"A": range(1, 22)})).collect()
    )
    assert (rows[-1].price_to_sma_20, rows[-1].obv_signal, rows[-1].bb_width) == approx(
        (0.826087, 1.605793, 2.057767)
    )
    first_valid_rows = {
        "log_return": 2,
        "return_lag3": 5,
        "rsi_14": 14,
        "volatility_14d": 15,
        "bb_width": 20,
        "obv_signal": 21,
    }
    assert {
        name: 1 + sum(row[name] is None for row in rows) for name in first_valid_rows
    } == first_valid_rows


def test_rsi_boundary_values(spark):
    rsi_df = indicators.rsi(
        create_panel_df(
            spark, {"down": range(20, 6, -1), "flat": [3] * 14, "up": range(1, 15)}
        )
    )
    assert column(rsi_df.where(F.col("trade_date") == day(13)), "rsi_14") == [
        0,
        None,
        100,
    ]


def test_on_balance_volume_starts_null(spark):
    panel = create_panel_df(spark, {"A": [10, 11, 11, 9]}, volumes=[100, 200, 300, 400])
    assert column(indicators.on_balance_volume(panel), "obv") == [None, 200, 200, -200]


def test_log_return_requires_two_positive_closes(spark):
    returns = indicators.log_return(
        create_panel_df(spark, {"A": [2, 2, 0, 1, -1, -2, 1, 2]})
    )
    assert column(returns, "log_return") == [
        None,
        0,
        None,
        None,
        None,
        None,
        None,
        approx(np.log(2)),
    ]


def test_volatility_is_exactly_zero_for_flat_prices(spark):
    panel = create_panel_df(spark, {"A": [1, 1e6, 0.3] + [0.1] * 15})
    assert (
        column(
            indicators.rolling_volatility(indicators.log_return(panel)),
            "volatility_14d",
        )[-1]
        == 0
    )


def test_ema_matches_pandas_across_many_blocks(spark):
    closes = generate_random_walks(1, 5000)["T000"]
    spans = {f"ema_{span}": span for span in (1, 2, 3, 9, 26, 200)}
    actual = (
        indicators.ema(create_panel_df(spark, {"A": closes}), "close_price", spans)
        .orderBy("trade_date")
        .toPandas()
    )
    for name, span in spans.items():
        assert actual[name].to_numpy() == approx(
            pd.Series(closes).ewm(span=span, adjust=False).mean().to_numpy(), rel=1e-12
        )


@pytest.mark.parametrize("spans", [(12, 26, 9), (5, 35, 5), (3, 200, 199)])
def test_macd_matches_pandas(spark, spans):
    closes = pd.Series(generate_random_walks(1, 2500)["T000"])
    macd_line = (
        closes.ewm(span=spans[0], adjust=False).mean()
        - closes.ewm(span=spans[1], adjust=False).mean()
    )
    histogram = macd_line - macd_line.ewm(span=spans[2], adjust=False).mean()
    actual = indicators.macd(create_panel_df(spark, {"A": closes}), *spans)
    assert column(actual, "macd_histogram") == approx(histogram.tolist(), abs=1e-11)


def test_macd_is_exactly_zero_for_flat_prices(spark):
    assert set(
        column(
            indicators.macd(create_panel_df(spark, {"A": [0.1] * 1100})),
            "macd_histogram",
        )
    ) == {0}


def test_rejects_zero_window_size(spark):
    with pytest.raises(ValueError, match="at least one row"):
        indicators.rsi(create_panel_df(spark, {"A": [1]}), rows=0)


def create_single_date_df(spark, column_name, values):
    return create_df(
        spark,
        [(f"T{i}", day(0), value) for i, value in enumerate(values)],
        f"ticker string, trade_date date, {column_name} double",
    )


def test_tied_returns_get_average_rank(spark):
    ranked = rank_target(
        create_single_date_df(
            spark, "target_fwd_return", [0.01, 0.02, 0.02, 0.05, None]
        )
    )
    assert column(ranked, "target") == [-0.25, 0.125, 0.125, 0.5, None]


@pytest.mark.parametrize(
    ("returns", "scores"),
    [
        ([1.0, 2.0, 3.0, None], [-1, 0, 1, None]),
        ([1.0], [None]),
        ([0.1] * 3, [None] * 3),
    ],
)
def test_z_scores_require_two_distinct_returns(spark, returns, scores):
    assert (
        column(
            cross_sectional_z(create_single_date_df(spark, "log_return", returns)),
            "cross_sectional_z",
        )
        == scores
    )


def test_feature_matrix_drops_warm_up_and_last_row_per_ticker(spark):
    features = feature_matrix(create_panel_df(spark, generate_random_walks(3, 30)))
    assert features.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.FEATURES
    ]
    assert column(features, "trade_date") == [day(i) for i in range(20, 29)] * 3
    assert len(feature_names(features)) == 16
    assert (
        select_features(features.withColumn("added", F.lit(1.0))).columns[-1] == "added"
    )


def test_features_have_no_lookahead_bias(spark):
    closes = generate_random_walks(4, 60)
    perturbed_closes = {
        ticker: np.concatenate([series[:40], series[40:] * (2 + i)])
        for i, (ticker, series) in enumerate(closes.items())
    }
    before, after = (
        feature_matrix(create_panel_df(spark, prices))
        .where(F.col("trade_date") < day(40))
        .drop("target", "target_fwd_return")
        for prices in (closes, perturbed_closes)
    )
    assert_same_rows(before, after, tolerance=1e-14)


def test_ema_skips_nulls(spark):
    rows = [
        ("A", day(i), value)
        for i, value in enumerate([None, 1.0, 1.0, None, 10.0, 10.0])
    ]
    ema_df = indicators.ema(
        create_df(spark, rows, "ticker string, trade_date date, x double"),
        "x",
        {"average": 9},
    )
    assert column(ema_df, "average") == [None, 1, 1, None, approx(2.8), approx(4.24)]
