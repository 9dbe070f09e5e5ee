"""Analyses of the relationship between news sentiment and returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.stats import pearson, quantize, fraction_true
from tickerloom.functions.windows import ticker_window
from tickerloom.operators.indicators import log_return
from tickerloom.operators.sentiment import attach_sentiment


def sentiment_lead_lag(
    panel: DataFrame, signal: DataFrame, max_shift: int = 5
) -> DataFrame:
    """Correlate sentiment with each ticker's return ``shift_rows`` rows later. Negative shifts use earlier returns."""
    window = ticker_window()
    shifted_returns = F.array(
        *(
            F.lead("log_return", shift).over(window)
            for shift in range(-max_shift, max_shift + 1)
        )
    )
    daily = attach_sentiment(log_return(panel), signal).select(
        "ticker", "macro_sentiment", "has_news", shifted_returns.alias("returns")
    )
    pairs = daily.select("*", F.posexplode("returns").alias("at", "later_return"))
    valid = F.col("has_news") & F.isnotnull("later_return")
    return pairs.groupBy("ticker", (F.col("at") - max_shift).alias("shift_rows")).agg(
        F.count_if(valid).alias("pair_count"),
        pearson(
            F.when(valid, F.col("macro_sentiment")),
            F.when(valid, F.col("later_return")),
        ).alias("correlation"),
    )


def sentiment_regime_returns(features: DataFrame) -> DataFrame:
    """Summarize forward returns by sentiment regime (good, neutral, bad) and same-day move (winner, middle, loser)."""
    sentiment = quantize(F.col("macro_sentiment"))
    z_score = quantize(F.col("cross_sectional_z"))
    regime = (
        F.when(sentiment > 0, "good").when(sentiment < 0, "bad").otherwise("neutral")
    )
    move = F.when(z_score > 1, "winner").when(z_score < -1, "loser").otherwise("middle")
    return features.groupBy(regime.alias("regime"), move.alias("move")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("trade_date").alias("day_count"),
        F.avg("target_fwd_return").alias("mean_fwd_return"),
        F.avg("target").alias("mean_target"),
        fraction_true(F.col("target_fwd_return") > 0).alias("up_share"),
    )
