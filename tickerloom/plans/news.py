"""Queries for headlines, their scores and the daily sentiment signal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.jobs.collect import collect_news
from tickerloom.jobs.sentiment import build_sentiment
from tickerloom.jobs.updates import backfill_sentiment
from tickerloom.operators import (
    headlines,
    phrase_scoring,
    sentiment,
    sentiment_studies,
    word_weights,
)
from tickerloom.plans import stages
from tickerloom.schemas import PANEL_KEY
from tickerloom.sources.inputs import input_path, load, load_word_tables


def read_news_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the date and title of every record in the historical news files.

    Each file is parsed using its own header, and the text is kept verbatim. Files missing either field are reported.
    """
    return collect_news(
        spark,
        stages.land_news_files(spark, data_dir),
        stages.new_output_path(spark, "news_records"),
    )


def clean_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headlines in the research period that have a valid date and title.

    One row per headline. Duplicates are retained because they count towards news volume.
    """
    return stages.news(spark, data_dir).select("headline_id", "news_date", "title")


def headline_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each outlet's retained headlines, and its dropped headlines by reason.

    Each headline is counted once, so an outlet that changes its date format or sends empty titles stands out.
    """
    outlet = F.coalesce("outlet", F.lit("")).alias("outlet")
    return headlines.headline_filter_counts(
        load(spark, data_dir, "headlines"), [outlet]
    )


def approx_distinct_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much duplicates inflate news volume, per day, month, year and overall.

    One row per period with the exact headline count and an approximate distinct title count, accurate to about 1%.
    """
    return headlines.approx_distinct_headlines(stages.news(spark, data_dir))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the news vocabulary with the sentiment lexicon.

    One row per token. Frequent tokens in the lexicon drive the scores; frequent tokens missing from it are candidates
    to add.
    """
    return headlines.lexicon_coverage(
        stages.news(spark, data_dir), load(spark, data_dir, "sentiment_lexicon")
    )


def headline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each headline's sentiment from -1 to 1.

    Token valences are summed after adjusting for capitals, modifiers, negation, a contrastive "but" and punctuation.
    """
    return stages.scored_news(spark, data_dir)


def headline_scores_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each headline's sentiment with extra rules for idioms, emoticons, bigram modifiers and special negations.

    The result has the same rows and columns as :func:`headline_scores`, so the two can be compared directly.
    """
    return phrase_scoring.score_headlines_full_rules(
        stages.news(spark, data_dir), load_word_tables(spark, data_dir)
    )


def extreme_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's three most positive and three most negative headlines.

    Useful for explaining a move in the daily signal. Headlines are deduplicated; ``copies`` is the occurrence count.
    """
    return sentiment.extreme_headlines(
        stages.news(spark, data_dir), load_word_tables(spark, data_dir)
    )


def macro_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market-wide daily signal: mean score, news volume and three-day rolling mean.

    One row per date with news, including weekends. The first two dates are used only as warm-up for the rolling mean.
    """
    input_paths = (
        input_path(data_dir, name)
        for name in ("headlines", "sentiment_lexicon", "sentiment_modifiers")
    )
    return build_sentiment(
        spark, *input_paths, stages.new_output_path(spark, "macro_sentiment")
    )


def trading_day_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment per trading day, with weekend and holiday news rolled forward.

    Joining on the exact date drops news from non-trading days; this table includes it.
    """
    totals = sentiment.daily_totals(stages.scored_news(spark, data_dir))
    return sentiment.trading_day_sentiment(stages.panel(spark, data_dir), totals)


def attach_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each closing price to the sentiment for the same date.

    Dates without news get neutral sentiment and ``has_news`` set to false. No bars are dropped or duplicated.
    """
    closes = stages.panel(spark, data_dir).select(*PANEL_KEY, "close_price")
    return sentiment.attach_sentiment(closes, stages.broadcast_signal(spark, data_dir))


def sentiment_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored sentiment signal from the historical news files and return the result.

    Only headlines missing from the archive are scored, after deduplication; ``added_headlines`` counts them per date.
    """
    return backfill_sentiment(
        spark,
        data_dir,
        stages.land_news_files(spark, data_dir),
        stages.new_output_path(spark, "store"),
    )


def sentiment_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead-lag correlation between sentiment and each ticker's returns.

    One row per ticker and shift from -5 to 5 rows. Only correlation at a positive shift is tradable.
    """
    return sentiment_studies.sentiment_lead_lag(
        stages.panel(spark, data_dir), stages.broadcast_signal(spark, data_dir)
    )


def sentiment_regime_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forward returns of daily winners and losers under positive, neutral and negative sentiment.

    One row per regime and price move. The interaction features are meant to capture the differences between regimes.
    """
    return sentiment_studies.sentiment_regime_returns(
        stages.model_table(spark, data_dir)
    )


def learned_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn token weights from the next market return and join them to the general-purpose lexicon's valences.

    One row per token that appears in at least five headlines. Where weight and valence disagree, the token has a
    market-specific meaning.
    """
    labelled = word_weights.labelled_headlines(
        stages.news(spark, data_dir), stages.panel(spark, data_dir)
    )
    lexicon = load(spark, data_dir, "sentiment_lexicon")
    weights = word_weights.learn_word_weights(labelled).join(lexicon, "token", "left")
    return weights.select(
        "token", "headline_count", "valence", "token_weight", "intercept"
    )
