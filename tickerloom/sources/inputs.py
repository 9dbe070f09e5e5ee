"""Loaders for the input tables, stored in a single directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom import schemas
from tickerloom.sources.word_lists import WordTables

INPUT_SCHEMAS = {
    "raw_bars": schemas.RAW_BARS,
    "bar_files": schemas.BAR_FILES,
    "watchlists": schemas.WATCHLISTS,
    "model_scores": schemas.MODEL_SCORES,
    "headlines": schemas.HEADLINES,
    "news_files": schemas.NEWS_FILES,
    "sentiment_lexicon": schemas.LEXICON,
    "sentiment_modifiers": schemas.MODIFIERS,
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def load_word_tables(spark: SparkSession, data_dir: str) -> WordTables:
    """Load the sentiment lexicon and modifier tables."""
    return WordTables(
        load(spark, data_dir, "sentiment_lexicon"),
        load(spark, data_dir, "sentiment_modifiers"),
    )
