"""Aggregate scored headlines into a market-wide daily signal and join it to the panel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.windows import rolling, expanding_window, date_window
from tickerloom.operators.calendar import join_daily
from tickerloom.operators.frames import drop_incomplete, fill_missing
from tickerloom.operators.groups import top_n_per_group
from tickerloom.operators.scoring import SCORE_DECIMALS, score_headlines
from tickerloom.runtime.sizing import broadcast_if_small
from tickerloom.schemas import SENTIMENT_COLUMNS
from tickerloom.sources.word_lists import WordTables

# A join match rate below this percentage suggests that the two tables' dates are misaligned.
MIN_MATCH_RATE = 80

_POINTS_PER_SCORE = 10**SCORE_DECIMALS


def macro_sentiment(scored_headlines: DataFrame) -> DataFrame:
    """Compute the daily signal from scored headlines: mean score, news volume and three-day rolling mean."""
    return smooth_sentiment(daily_sentiment(daily_totals(scored_headlines)))


def daily_totals(
    scored_headlines: DataFrame, by: Sequence[str] = (), **conditions: Column
) -> DataFrame:
    """Aggregate ``score_points``, ``macro_news_volume`` and a headline count for each of ``conditions`` per date.

    Scores are summed as integer ten-thousandths, so totals are exact regardless of row order or batching.
    ``by`` lists additional grouping columns.
    """
    return scored_headlines.groupBy("news_date", *by).agg(
        F.sum(F.rint(F.col("score") * _POINTS_PER_SCORE).cast("long")).alias(
            "score_points"
        ),
        F.count("*").alias("macro_news_volume"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )


def merge_daily_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine two :func:`daily_totals` results by summing them per date."""
    sums = (F.sum(name).alias(name) for name in left.columns if name != "news_date")
    return left.unionByName(right).groupBy("news_date").agg(*sums)


def daily_sentiment(totals: DataFrame) -> DataFrame:
    """Derive ``macro_sentiment``, the mean score including neutral headlines, from :func:`daily_totals`."""
    count_columns = [
        name for name in totals.columns if name not in ("news_date", "score_points")
    ]
    mean = _mean_score(F.col("score_points"), F.col("macro_news_volume"))
    return totals.select("news_date", mean.alias("macro_sentiment"), *count_columns)


def smooth_sentiment(
    daily: DataFrame, days: int = 3, by: Sequence[str] = ()
) -> DataFrame:
    """Add an unweighted rolling mean over the last ``days`` dates with news, dropping the warm-up rows."""
    name = f"macro_sentiment_{days}d"
    smoothed = daily.withColumn(
        name, rolling(F.avg, "macro_sentiment", days, date_window("news_date", by))
    )
    return drop_incomplete(smoothed, [name])


def attach_sentiment(panel: DataFrame, signal: DataFrame | None) -> DataFrame:
    """Left join the signal to the panel by date, replacing any existing sentiment columns and setting ``has_news``.

    Unmatched dates, or all dates if ``signal`` is None, get neutral values. Values are not forward-filled.
    """
    base = panel.drop(*SENTIMENT_COLUMNS, "has_news")
    if signal is None:
        neutral = {
            "macro_sentiment": F.lit(0.0),
            "macro_news_volume": F.lit(0).cast("long"),
        }
        return base.withColumns(
            {**neutral, "macro_sentiment_3d": F.lit(0.0), "has_news": F.lit(False)}
        )
    daily = signal.select(
        F.col("news_date").alias("trade_date"),
        *SENTIMENT_COLUMNS,
        F.lit(True).alias("has_news"),
    )
    joined = base.join(broadcast_if_small(daily), "trade_date", "left")
    enriched = joined.select(*base.columns, *SENTIMENT_COLUMNS, "has_news")
    return fill_missing(
        enriched, {**dict.fromkeys(SENTIMENT_COLUMNS, 0), "has_news": False}
    )


def join_audit(
    panel: DataFrame, signal: DataFrame, min_match_rate: float = MIN_MATCH_RATE
) -> DataFrame:
    """Return a one-row audit of the :func:`attach_sentiment` join: fan-out from duplicate dates and unmatched rows.

    The audit uses per-date row counts from each side, so the full join is never executed.
    """
    signal_counts = signal.groupBy(F.col("news_date").alias("trade_date")).agg(
        F.count("*").alias("matches")
    )
    daily_counts = join_daily(
        panel.groupBy("trade_date").agg(F.count("*").alias("rows")),
        signal_counts,
        "left",
    )
    row_count = F.col("rows")
    metrics = {
        "rows_before": row_count,
        "rows_after": row_count * F.coalesce("matches", F.lit(1)),
        "missing_rows": F.when(F.isnull("matches"), row_count),
    }
    match_rate = 100 - F.try_divide(F.col("missing_rows") * 100, "rows_after")
    return daily_counts.agg(
        *(
            F.coalesce(F.sum(value), F.lit(0)).alias(name)
            for name, value in metrics.items()
        )
    ).select(
        "rows_before",
        "rows_after",
        (F.col("rows_before") == F.col("rows_after")).alias("is_stable"),
        "missing_rows",
        match_rate.alias("match_rate"),
        F.coalesce(match_rate < min_match_rate, F.lit(False)).alias("low_match"),
    )


def trading_day_sentiment(panel: DataFrame, totals: DataFrame) -> DataFrame:
    """Aggregate sentiment per trading day, rolling weekend and holiday news forward to the next trading day."""
    trading_days = (
        panel.select("trade_date")
        .distinct()
        .withColumn("news_date", F.col("trade_date"))
    )
    next_trade_date = F.last("trade_date", ignorenulls=True).over(
        expanding_window(date_window(F.desc("news_date")))
    )
    aligned = trading_days.join(totals, "news_date", "full").withColumn(
        "trade_date", next_trade_date
    )
    volume = F.col("macro_news_volume")
    aggregated = (
        drop_incomplete(aligned, ["trade_date"])
        .groupBy("trade_date")
        .agg(
            F.sum(volume).alias("headline_count"),
            F.sum(F.when(F.col("news_date") < F.col("trade_date"), volume)).alias(
                "rolled_count"
            ),
            _mean_score(F.sum("score_points"), F.sum(volume)).alias("sentiment"),
        )
    )
    return fill_missing(
        aggregated, {"headline_count": 0, "rolled_count": 0, "sentiment": 0}
    )


def extreme_headlines(
    headlines: DataFrame, tables: WordTables, top_n: int = 3
) -> DataFrame:
    """Return each day's ``top_n`` most positive and most negative headlines, deduplicated by date and title."""
    deduplicated = headlines.groupBy("news_date", "title").agg(
        F.min("headline_id").alias("headline_id"), F.count("*").alias("copies")
    )
    score = F.col("score")
    scored = (
        score_headlines(deduplicated, tables, keep=("news_date", "copies"))
        .filter(score != 0)
        .withColumn("side", F.when(score > 0, "positive").otherwise("negative"))
    )
    extremes = top_n_per_group(
        scored,
        ["news_date", "side"],
        [F.abs(score).desc(), "headline_id"],
        top_n,
        "story_rank",
    )
    # There are at most 2 * top_n rows per date, so broadcast them to look up titles without reshuffling the archive.
    with_titles = headlines.select("headline_id", "title").join(
        F.broadcast(extremes), "headline_id"
    )
    return with_titles.select(
        "news_date", "side", "story_rank", "headline_id", "title", "score", "copies"
    )


def _mean_score(score_points: Column, headline_count: Column) -> Column:
    return score_points / headline_count / _POINTS_PER_SCORE
