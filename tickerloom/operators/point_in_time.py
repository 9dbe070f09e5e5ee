"""Point-in-time model features, computed only from the data available by the end of each date.

Replaying every ticker's history for every date would be quadratic. However, only late-arriving bars revise a history,
so all dates between two such arrivals share one snapshot: a *vintage*. Each vintage needs only its own dates, the
preceding warm-up rows and the EMA seeds at the first warm-up row. The standard indicators then run on each vintage.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.parsing import finite_or_null
from tickerloom.functions.windows import expanding_window, date_window
from tickerloom.operators.cross_section import cross_sectional_z, date_groups
from tickerloom.operators.features import sentiment_interactions
from tickerloom.operators.frames import (
    fill_missing,
    deduplicate_by_version,
    normalize_date,
)
from tickerloom.operators.indicators import EMA_SPANS, WARM_UP_ROWS, continue_indicators
from tickerloom.operators.sentiment import (
    attach_sentiment,
    daily_sentiment,
    daily_totals,
    smooth_sentiment,
)
from tickerloom.runtime.scratch import materialize
from tickerloom.runtime.sizing import repartition_for_windows
from tickerloom.schemas import MODEL_FEATURES, PANEL_KEY, TECHNICAL_FEATURES

_VINTAGES_SCHEMA = ", ".join(
    [
        "ticker string, vintage date, trade_date date, close_price double, volume long, bar_count long",
        *(f"{name} double" for name in EMA_SPANS),
    ]
)


def point_in_time_features(raw: DataFrame, scored_news: DataFrame) -> DataFrame:
    """Return ``known_bars``, ``close_price`` and the model features of each bar available by the end of its trade date.

    ``raw`` holds ingested bars with ``loaded_at``, and ``scored_news`` holds headlines with ``received_at``. A
    late-arriving bar gets no output row, but is part of the history from its arrival date onwards. Undefined features
    are null, and later arrivals never change an existing row.
    """
    ticker_features = [
        name for name in TECHNICAL_FEATURES if name != "cross_sectional_z"
    ]
    indicators_df = point_in_time_indicators(raw).select(
        *PANEL_KEY, "known_bars", "close_price", "log_return", *ticker_features
    )
    enriched_df = attach_sentiment(
        cross_sectional_z(indicators_df, date_groups(raw)),
        point_in_time_sentiment(scored_news),
    )
    return sentiment_interactions(enriched_df).select(
        *PANEL_KEY, "known_bars", "close_price", *MODEL_FEATURES
    )


def point_in_time_indicators(raw: DataFrame) -> DataFrame:
    """Compute indicators per ticker and date from the bars available as of that date, counted in ``known_bars``.

    Bars are first deduplicated per trade date and arrival date, so the calendar bounds each ticker's row count.
    """
    bars_df = normalize_date(raw).select(
        *PANEL_KEY,
        _available_date("trade_date", "loaded_at"),
        "bar_id",
        finite_or_null("close_price").alias("close_price"),
        "volume",
    )
    versions_df = deduplicate_by_version(
        fill_missing(bars_df, {"volume": 0}), [*PANEL_KEY, "known_on"], "bar_id"
    )
    vintages_df = versions_df.groupBy("ticker").applyInArrow(
        _build_vintages, _VINTAGES_SCHEMA
    )
    indicators_df = continue_indicators(
        repartition_for_windows(
            vintages_df.withColumn("ticker", F.struct("ticker", "vintage")), "ticker"
        )
    )
    in_vintage_df = indicators_df.where(F.col("trade_date") >= F.col("vintage")).drop(
        "vintage"
    )
    return in_vintage_df.withColumn("ticker", F.col("ticker.ticker")).withColumnRenamed(
        "bar_count", "known_bars"
    )


def point_in_time_sentiment(scored_news: DataFrame, days: int = 3) -> DataFrame:
    """Compute and materialize the daily sentiment signal from the headlines received by the end of each date.

    Only dates with on-time news get a row. A headline affects at most ``days`` such dates, so the totals per news
    date and arrival date are replicated only that many times.
    """
    arrivals_df = scored_news.select(
        "news_date", _available_date("news_date", "received_at"), "score"
    ).dropna()
    totals_df = daily_totals(arrivals_df, by=["known_on"])
    is_on_time = F.col("known_on") == F.col("news_date")
    window = expanding_window(date_window(F.struct("news_date", "known_on")))
    numbered_df = materialize(
        totals_df.withColumn("turn", F.count_if(is_on_time).over(window)), "arrivals"
    )
    as_of_dates_df = numbered_df.where(is_on_time).select(
        "turn", F.col("news_date").alias("as_of")
    )
    exploded_df = numbered_df.withColumn(
        "turn", F.explode(F.sequence("turn", F.col("turn") + days - 1))
    )
    available_df = exploded_df.join(as_of_dates_df, "turn").where(
        F.col("known_on") <= F.col("as_of")
    )
    sums = (F.sum(name).alias(name) for name in ("score_points", "macro_news_volume"))
    smoothed_df = smooth_sentiment(
        daily_sentiment(available_df.groupBy("as_of", "news_date").agg(*sums)),
        days,
        by=["as_of"],
    )
    return materialize(
        smoothed_df.where(F.col("as_of") == F.col("news_date")).drop("as_of"), "signal"
    )


def _available_date(date_col: str, arrival_col: str) -> Column:
    """Return ``known_on``: the later of a row's event date and arrival date, or null if the arrival time is unknown."""
    available_date = F.when(
        F.isnotnull(arrival_col),
        F.greatest(F.col(date_col), F.col(arrival_col).cast("date")),
    )
    return available_date.alias("known_on")


def _build_vintages(versions: pa.Table) -> pa.Table:
    """Build one ticker's vintages, each keyed by its first date and preceded by warm-up rows as known on that date."""
    versions = versions.sort_by([("trade_date", "ascending"), ("bar_id", "ascending")])
    trade_dates, known_on, raw_closes = (
        versions[name].to_numpy() for name in ("trade_date", "known_on", "close_price")
    )
    on_time_dates = trade_dates[known_on == trade_dates]
    revision_dates = np.unique(known_on[known_on > trade_dates])
    _, vintage_starts = np.unique(
        np.searchsorted(revision_dates, on_time_dates, side="right"), return_index=True
    )
    decay_factors = 1 - 2 / (np.array(list(EMA_SPANS.values())) + 1)
    decay_weights = decay_factors[:, None] ** np.arange(len(trade_dates), 0, -1)

    def build_vintage(dates: np.ndarray) -> tuple[np.ndarray, ...]:
        indices, closes = _clean_history(
            trade_dates, raw_closes, np.flatnonzero(known_on <= dates[-1])
        )
        start = max(np.searchsorted(trade_dates[indices], dates[0]) - WARM_UP_ROWS, 0)
        ema_seeds = np.full((len(indices) - start, len(decay_factors)), np.nan)
        # The EMA equals the close minus the exponentially decayed sum of all price changes up to that row.
        ema_seeds[:1] = closes[start : start + 1, None] - decay_weights[
            :, len(trade_dates) - start :
        ] @ np.diff(closes[: start + 1])
        return (
            np.full(len(ema_seeds), dates[0]),
            indices[start:],
            closes[start:],
            np.arange(start, len(indices)) + 1,
            ema_seeds,
        )

    empty_vintage = (
        trade_dates[:0],
        np.arange(0),
        raw_closes[:0],
        np.arange(0),
        np.empty((0, len(decay_factors))),
    )
    vintages = map(build_vintage, np.split(on_time_dates, vintage_starts)[1:])
    vintage_dates, indices, closes, bar_counts, ema_seeds = map(
        np.concatenate, zip(empty_vintage, *vintages)
    )
    bars = versions.select([*PANEL_KEY, "volume"]).take(indices)
    return pa.table(
        {
            **dict(zip(bars.column_names, bars.columns)),
            "vintage": vintage_dates,
            "close_price": closes,
            "bar_count": bar_counts,
            **{
                name: pa.array(values, from_pandas=True)
                for name, values in zip(EMA_SPANS, ema_seeds.T)
            },
        }
    )


def _clean_history(
    trade_dates: np.ndarray, closes: np.ndarray, known_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each date's latest known row index and forward-filled close, starting at the first non-null close."""
    latest_idx = known_idx[
        np.append(trade_dates[known_idx[:-1]] < trade_dates[known_idx[1:]], True)
    ]
    fill_idx = np.maximum.accumulate(
        np.where(np.isnan(closes[latest_idx]), -1, latest_idx)
    )
    return latest_idx[fill_idx >= 0], closes[fill_idx[fill_idx >= 0]]
