"""Streaming job for headline sentiment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickerloom.operators.headlines import NEWS_END, NEWS_START, clean_headlines
from tickerloom.operators.scoring import score_headlines
from tickerloom.operators.sentiment import daily_totals
from tickerloom.sources.word_lists import WordTables
from tickerloom.stores.sentiment import SentimentStore
from tickerloom.streaming.runner import on_each_batch

# A headline received more than this many days after its news date is counted as late.
ALLOWED_LATENESS_DAYS = 1


def get_sentiment_store(spark: SparkSession, store_path: str) -> SentimentStore:
    """Return the output store of :func:`maintain_sentiment`, which includes a ``late_headlines`` count per date."""
    return SentimentStore(spark, store_path, counts=["late_headlines"])


def maintain_sentiment(
    raw_df: DataFrame,
    word_tables: WordTables,
    store_path: str,
    start: date = NEWS_START,
    end: date = NEWS_END,
) -> DataStreamWriter:
    """Score incoming headlines and add them to the totals for their news date, regardless of how late they arrive."""
    store = get_sentiment_store(raw_df.sparkSession, store_path)
    is_late = F.datediff(F.to_date("received_at"), "news_date") > ALLOWED_LATENESS_DAYS

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = score_headlines(
            batch_df, word_tables, keep=("news_date", "is_late")
        )
        store.add(batch_id, daily_totals(scored_df, late_headlines=F.col("is_late")))

    return on_each_batch(
        clean_headlines(raw_df, start, end).withColumn("is_late", is_late),
        store_path,
        process_batch,
    )
