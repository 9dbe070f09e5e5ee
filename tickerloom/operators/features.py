"""Build the feature matrix: returns, label, technical indicators and sentiment per ticker and date."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.windows import ticker_window
from tickerloom.operators.cross_section import (
    cross_sectional_z,
    date_groups,
    target_and_z,
    z_score_against,
)
from tickerloom.operators.frames import drop_incomplete
from tickerloom.operators.groups import Groups
from tickerloom.operators.indicators import (
    WARM_UP_ROWS,
    all_indicators,
    log_return,
    macd,
    trailing_indicators,
)
from tickerloom.operators.sentiment import attach_sentiment
from tickerloom.runtime.sizing import repartition_for_windows
from tickerloom.schemas import (
    FEATURES,
    INTERACTIONS,
    MODEL_FEATURES,
    NON_FEATURES,
    PANEL,
    PANEL_KEY,
    PRICES,
    TECHNICAL_FEATURES,
)

# Columns derived from a single ticker's history, independent of other tickers and news sentiment.
PER_TICKER_COLUMNS = (
    "log_return",
    "target_fwd_return",
    *(name for name in TECHNICAL_FEATURES if name != "cross_sectional_z"),
)

# Only these columns need null checks. The others are never null, or null only when one of these is; omitting them
# lets Spark prune them when the caller does not select them.
_NULLABLE_COLUMNS = tuple(
    name
    for name in (*PRICES, *PER_TICKER_COLUMNS, "cross_sectional_z")
    if name != "macd_histogram"
)


def feature_matrix(
    panel: DataFrame,
    sentiment: DataFrame | None = None,
    dates: Groups | None = None,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Build the 26-column feature matrix, dropping incomplete rows. ``sentiment`` defaults to neutral for every date.

    The panel is shuffled twice: by ticker for the indicators, then by date for ranks and z-scores. Callers that fan out
    each date's rows downstream can set ``rows_per_task``, the approximate partition size of the second shuffle.
    """
    ticker_df = ticker_features(panel)
    dates = dates or date_groups(panel)
    if rows_per_task and not dates.oversized:
        ticker_df = repartition_for_windows(
            ticker_df, "trade_date", share=rows_per_task
        )
    return finalize_features(ticker_df, sentiment, dates)


def ticker_features(panel: DataFrame) -> DataFrame:
    """Add :data:`PER_TICKER_COLUMNS` to the panel without dropping any rows."""
    return all_indicators(panel).select(*PANEL.names, *PER_TICKER_COLUMNS)


def finalize_features(
    ticker_df: DataFrame, sentiment: DataFrame | None, dates: Groups
) -> DataFrame:
    """Build the feature matrix from :func:`ticker_features` output, which must include every row for each of its dates.

    Ranks and z-scores are computed before incomplete rows are dropped.
    """
    return with_sentiment_features(
        drop_incomplete(target_and_z(ticker_df, dates), _NULLABLE_COLUMNS), sentiment
    )


def has_ticker_features() -> Column:
    """Return a predicate matching :func:`ticker_features` rows with no nulls in the required per-ticker columns."""
    return ~F.greatest(
        *(F.isnull(name) for name in _NULLABLE_COLUMNS if name != "cross_sectional_z")
    )


def with_sentiment_features(
    ranked_df: DataFrame, sentiment: DataFrame | None
) -> DataFrame:
    """Add ``sentiment`` and its interaction features to ``ranked_df``, then select the feature matrix columns."""
    return sentiment_interactions(attach_sentiment(ranked_df, sentiment)).select(
        *FEATURES.names
    )


def sentiment_interactions(df: DataFrame) -> DataFrame:
    """Multiply market-wide sentiment by per-ticker features to add interaction terms that vary across tickers."""
    sentiment = F.col("macro_sentiment")
    return df.withColumns(
        {name: sentiment * F.col(feature) for name, feature in INTERACTIONS.items()}
    )


def feature_names(df: DataFrame, exclude: Collection[str] = NON_FEATURES) -> list[str]:
    """Return all column names not in ``exclude``. Any column added to the table is used for training by default."""
    return [name for name in df.columns if name not in exclude]


def select_features(
    df: DataFrame, exclude: Collection[str] = NON_FEATURES
) -> DataFrame:
    """Select only the key, label and feature columns."""
    return df.select(*PANEL_KEY, "target", *feature_names(df, exclude))


def latest_features(panel: DataFrame, sentiment: DataFrame | None = None) -> DataFrame:
    """Compute features for each ticker's latest row, which the feature matrix omits because it has no label yet."""
    recent = _last_rows(macd(panel), WARM_UP_ROWS + 1)
    latest = z_score_against(
        _last_rows(trailing_indicators(recent), 1), log_return(panel)
    )
    has_nulls = F.greatest(*(F.isnull(name) for name in TECHNICAL_FEATURES))
    return sentiment_interactions(attach_sentiment(latest, sentiment)).select(
        *PANEL_KEY,
        *MODEL_FEATURES,
        (~has_nulls).alias("is_complete"),
        (F.col("trade_date") == panel.agg(F.max("trade_date")).scalar()).alias(
            "is_current"
        ),
    )


def dropped_row_counts(panel: DataFrame, dates: Groups | None = None) -> DataFrame:
    """Count the clean rows excluded from the feature matrix, by ticker and reason."""
    features = cross_sectional_z(ticker_features(panel), dates or date_groups(panel))
    complete_row_date = F.when(
        has_ticker_features() & F.isnotnull("cross_sectional_z"), F.col("trade_date")
    )
    ticker_stats = features.groupBy("ticker").agg(
        F.count("*").alias("clean_rows"),
        F.count(complete_row_date).alias("kept_rows"),
        F.min(complete_row_date).alias("first_kept"),
        F.max(complete_row_date).alias("last_kept"),
    )
    clean_rows = F.col("clean_rows")
    warm_up_rows = F.least(clean_rows, F.lit(WARM_UP_ROWS))
    unlabelled_rows = (clean_rows > WARM_UP_ROWS).cast("long")
    return ticker_stats.select(
        "ticker",
        "clean_rows",
        warm_up_rows.alias("warm_up_rows"),
        unlabelled_rows.alias("unlabelled_rows"),
        (clean_rows - warm_up_rows - unlabelled_rows - F.col("kept_rows")).alias(
            "undefined_rows"
        ),
        "kept_rows",
        "first_kept",
        "last_kept",
    )


def _last_rows(panel: DataFrame, num_rows: int) -> DataFrame:
    """Return the last ``num_rows`` rows per ticker, using ``lead`` to avoid a descending sort."""
    with_lead = panel.withColumn(
        "_later", F.lead("trade_date", num_rows).over(ticker_window())
    )
    return with_lead.filter(F.isnull("_later")).drop("_later")
