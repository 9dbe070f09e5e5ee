"""Prepare predictions from an external model for evaluation and backtesting."""

from pyspark.sql import DataFrame

from tickerloom.functions.parsing import finite_or_null
from tickerloom.operators import indicators
from tickerloom.operators.cross_section import date_groups, rank_target
from tickerloom.operators.frames import drop_incomplete, deduplicate_by_version
from tickerloom.schemas import PANEL_KEY

_OUTCOME_COLUMNS = ("volatility_14d", "target_fwd_return")


def latest_scores(scores: DataFrame) -> DataFrame:
    """Deduplicate by ticker and date, keeping the highest ``score_id`` even if it retracts the prediction."""
    cleaned_scores = scores.select(
        *PANEL_KEY, finite_or_null("prediction").alias("prediction"), "score_id"
    )
    return deduplicate_by_version(cleaned_scores, PANEL_KEY, "score_id")


def tradable_bars(panel: DataFrame, labelled: bool = False) -> DataFrame:
    """Return the bars that have both a volatility for position sizing and a next-day return for settlement.

    If ``labelled`` is set, add ``target``, ranked across all tickers on the date, including untradable ones.
    """
    bars = indicators.rolling_volatility(
        indicators.forward_return(indicators.log_return(panel))
    )
    bars = bars.select(*PANEL_KEY, *_OUTCOME_COLUMNS)
    return drop_incomplete(
        rank_target(bars, date_groups(panel)) if labelled else bars, _OUTCOME_COLUMNS
    )


def scored_panel(current_scores: DataFrame, bars: DataFrame) -> DataFrame:
    """Inner join the current scores to the tradable bars on ticker and date."""
    return current_scores.select(*PANEL_KEY, "prediction").join(bars, list(PANEL_KEY))
