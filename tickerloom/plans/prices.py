"""Queries that ingest, clean and validate daily bars."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs.clean import clean_bars, store_by_year
from tickerloom.jobs.collect import collect_bars
from tickerloom.jobs.updates import upsert_downloads
from tickerloom.operators import quality
from tickerloom.plans import stages
from tickerloom.runtime.scratch import materialize
from tickerloom.runtime.sizing import repartition_if_small
from tickerloom.schemas import PANEL_KEY
from tickerloom.sources.bar_files import ingest_bars
from tickerloom.sources.inputs import input_path, load


def collect_raw_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the price downloads for watchlist tickers into the raw panel.

    One row per record dated from 2020 to 2024, with the ``file_id`` of its download. Duplicates and overlaps are
    retained so that the cleaning step can choose which version to keep.
    """
    landing_dir = stages.land_bar_files(spark, data_dir)
    tickers = load(spark, data_dir, "watchlists")
    return collect_bars(
        spark, landing_dir, stages.new_output_path(spark, "raw_panel.csv"), tickers
    )


def collection_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report download coverage for every watchlist ticker.

    One row per ticker with its file count, row count and date range. Tickers with no data appear with zero counts,
    which identifies failed downloads.
    """
    universe = load(spark, data_dir, "watchlists")
    files = load(spark, data_dir, "bar_files")
    return quality.collection_log(
        universe, files, ingest_bars(repartition_if_small(files, "file_id"), universe)
    )


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one bar per ticker and day, and forward-fill prices.

    The latest version of each bar is kept, missing volume is set to 0, and days before a ticker's first close are
    dropped. All returns and indicators are computed from this table.
    """
    return clean_bars(
        spark,
        input_path(data_dir, "raw_bars"),
        stages.new_output_path(spark, "clean_panel"),
    )


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, unparseable dates, missing values and invalid prices per ticker.

    One row per ticker. Cleaning silently repairs or drops these bars; this report shows how many are affected.
    """
    return quality.bar_quality_report(load(spark, data_dir, "raw_bars"))


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive missing trading days within each ticker's history.

    One row per gap, with the close on either side. Returns use row offsets, so one that spans a gap covers several
    days.
    """
    return quality.calendar_gaps(
        materialize(
            stages.panel(spark, data_dir).select(*PANEL_KEY, "close_price"), "closes"
        )
    )


def stage_table_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean panel from a CSV staging table into a table partitioned by year.

    Values are unchanged. Readers get partition pruning on year and, since the files are sorted, data skipping on
    ticker.
    """
    staging_path = stages.write_stage(stages.panel(spark, data_dir), "clean_panel.csv")
    return store_by_year(
        spark, staging_path, stages.new_output_path(spark, "panel_by_year")
    )


def panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the downloads into the stored panel and return it with each row's merge action.

    A downloaded bar with a close replaces the stored bar or is inserted, and dependent forward-filled rows are
    recomputed. ``merge_action`` is ``inserted``, ``replaced`` or ``kept``.
    """
    return upsert_downloads(
        spark,
        data_dir,
        stages.land_bar_files(spark, data_dir),
        stages.new_output_path(spark, "store"),
    )
