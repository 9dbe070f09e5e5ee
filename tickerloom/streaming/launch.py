"""Build and run streaming jobs by name, given an input directory, a store, and the static tables they join."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tickerloom import schemas
from tickerloom.operators.cleaning import clean_panel
from tickerloom.operators.scores import tradable_bars
from tickerloom.runtime import filesystem
from tickerloom.sources.inputs import load, load_word_tables
from tickerloom.streaming import bars, news, scores
from tickerloom.streaming.runner import run, read_parquet_stream

STREAMS = ("downloads", "panel", "indicators", "sentiment", "picks")


def build_stream_writer(
    spark: SparkSession, name: str, inbox: str, store_path: str, data_dir: str
) -> DataStreamWriter:
    """Build the writer for the named streaming job. It can be reused to restart the job after a stop."""
    filesystem.make_folder(spark, inbox)
    match name:
        case "downloads":
            return bars.ingest_downloads(
                spark, inbox, store_path, load(spark, data_dir, "watchlists")
            )
        case "panel":
            return bars.maintain_panel(
                read_parquet_stream(spark, inbox, schemas.RAW_BARS), store_path
            )
        case "indicators":
            return bars.maintain_indicators(
                read_parquet_stream(spark, inbox, schemas.RAW_BARS), store_path
            )
        case "sentiment":
            word_tables = load_word_tables(spark, data_dir)
            return news.maintain_sentiment(
                read_parquet_stream(spark, inbox, schemas.HEADLINES),
                word_tables,
                store_path,
            )
        case "picks":
            tradable_df = tradable_bars(clean_panel(load(spark, data_dir, "raw_bars")))
            return scores.maintain_picks(
                read_parquet_stream(spark, inbox, schemas.MODEL_SCORES),
                tradable_df,
                store_path,
            )
    raise ValueError(f"There is no stream named {name!r}; choose one of {STREAMS}.")


def run_stream(
    spark: SparkSession,
    name: str,
    inbox: str,
    store_path: str,
    data_dir: str,
    every: str | None = None,
) -> None:
    """Incrementally update a store from the files that arrive in an inbox directory."""
    run(spark, build_stream_writer(spark, name, inbox, store_path, data_dir), every)
