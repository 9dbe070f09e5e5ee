"""Build one clean panel from the exports of several tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import schemas
from tickerloom.functions.parsing import finite_or_null
from tickerloom.jobs.reporting import write_report
from tickerloom.operators.cleaning import fill_gaps
from tickerloom.operators.date_formats import (
    DATE_FORMATS,
    parse_date_prefix,
    infer_date_formats,
)
from tickerloom.operators.frames import (
    deduplicate_by_version,
    row_counts,
    sort_panel,
    union_panels,
)
from tickerloom.runtime.scratch import materialize
from tickerloom.schemas import BAR_VALUES, PANEL_KEY, PRICES
from tickerloom.sources.tables import sidecar_path, read_table, store


def import_exports(
    spark: SparkSession,
    exports: Sequence[str],
    output_path: str,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Overwrite the clean panel by merging several raw panels, inferring the date format of each separately.

    Each row records the 0-based index and date format of its source export. Prices are forward-filled across exports.
    Rows with a missing ticker or an unparseable date are written to the side table ``<output>_rejected``.
    """
    export_dfs = (
        read_table(
            spark, path, schemas.RAW_BARS, optional=("bar_id", "volume", "loaded_at")
        )
        for path in exports
    )
    combined_df = union_panels(
        df.withColumn("export_no", F.lit(export_no))
        for export_no, df in enumerate(export_dfs)
    )
    raw_df = materialize(combined_df, "exports")
    inferred_formats = infer_date_formats(raw_df, date_formats)
    export_formats = [
        inferred_formats.get(export_no, date_formats[0])
        for export_no in range(len(exports))
    ]

    date_exprs = (
        F.when(F.col("date_format") == fmt, parse_date_prefix(F.col("date_text"), fmt))
        for fmt in set(export_formats)
    )
    parsed_df = raw_df.withColumn(
        "date_format", F.lit(export_formats)[F.col("export_no")]
    ).withColumn("trade_date", F.coalesce(*date_exprs))
    reason = F.when(F.isnull("ticker"), "no_ticker").when(
        F.isnull("trade_date"), "unreadable_date"
    )
    rejected_df = store(
        parsed_df.withColumn("reason", reason).dropna(subset="reason"),
        sidecar_path(output_path, "rejected"),
    )

    # Without a bar_id, the later export takes precedence. Ties within an export are broken by a content hash.
    version = F.struct("bar_id", "export_no", F.xxhash64(*BAR_VALUES)).alias("version")
    price_cols = (finite_or_null(price).alias(price) for price in PRICES)
    bars_df = parsed_df.select(
        *PANEL_KEY, *price_cols, "volume", "export_no", "date_format", version
    )
    latest_df = (
        deduplicate_by_version(bars_df, PANEL_KEY, "version")
        .drop("version")
        .repartitionByRange("ticker")
    )
    panel_df = store(sort_panel(fill_gaps(latest_df)), output_path)
    rejection_counts = dict(row_counts(rejected_df, ["reason"]).collect())
    write_report(
        spark,
        output_path,
        date_formats=dict(zip(exports, export_formats)),
        rejected_rows=rejection_counts,
    )
    return panel_df
