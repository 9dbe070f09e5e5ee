"""Returns and technical indicators, with one query per family. Each returns one row per bar in the clean panel."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import cross_section, indicators
from tickerloom.plans import stages
from tickerloom.schemas import BAR_VALUES


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily log return, the forward return and three lagged returns.

    The forward return is what a position opened that day earns; the lags let a model capture momentum and reversal.
    """
    returns = indicators.log_return(stages.panel(spark, data_dir))
    return (
        returns.transform(indicators.forward_return)
        .transform(indicators.return_lags)
        .drop(*BAR_VALUES)
    )


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-day moving average, the close's distance from it, and the Bollinger Bands.

    The distance measures how overextended the price is, and the band width measures volatility. All are null for each
    ticker's first 19 rows.
    """
    return indicators.bollinger_bands(stages.panel(spark, data_dir)).drop(*BAR_VALUES)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day rolling volatility of log returns.

    Used both as a model feature and for position sizing. Null unless all 14 returns are present.
    """
    returns = indicators.log_return(stages.panel(spark, data_dir))
    return indicators.rolling_volatility(returns).drop(*BAR_VALUES, "log_return")


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day relative strength index (RSI).

    It ranges from 0 (only losses) to 100 (only gains) and identifies oversold and overbought tickers.
    """
    return indicators.rsi(stages.panel(spark, data_dir)).drop(*BAR_VALUES)


def on_balance_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-balance volume (OBV), the cumulative volume signed by price direction, and its 20-day z-score.

    OBV shows whether volume confirms a price move. The z-score makes it comparable across tickers.
    """
    return indicators.obv_signal(
        indicators.on_balance_volume(stages.panel(spark, data_dir))
    ).drop(*BAR_VALUES)


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of the close, and the MACD line, signal and histogram.

    The histogram, in price units, reflects changes in trend momentum. Uses the full history, with no warm-up period.
    """
    return indicators.macd(stages.panel(spark, data_dir)).drop(*BAR_VALUES, "ema_9")


def rank_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's label: the centred cross-sectional percentile rank of the next-day return.

    Ranking removes the market-wide move and limits the effect of outliers, so the model learns relative performance.
    """
    returns = indicators.forward_return(
        indicators.log_return(stages.panel(spark, data_dir))
    )
    return cross_section.rank_target(
        returns.drop(*BAR_VALUES, "log_return"), stages.dates(spark, data_dir)
    )


def cross_sectional_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each daily return across all tickers on the same date.

    This separates a ticker's idiosyncratic move from the market's.
    """
    returns = indicators.log_return(stages.panel(spark, data_dir)).drop(*BAR_VALUES)
    return cross_section.cross_sectional_z(returns, stages.dates(spark, data_dir))
