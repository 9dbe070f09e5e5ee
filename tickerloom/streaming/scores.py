"""Streaming job that updates daily picks from model scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickerloom.operators.frames import deduplicate_by_version
from tickerloom.operators.portfolio import TOP_N, daily_picks
from tickerloom.operators.scores import latest_scores, scored_panel
from tickerloom.runtime.scratch import materialize, scratch_path
from tickerloom.schemas import DATE, DOUBLE, LONG, PANEL_KEY, STRING, schema
from tickerloom.sources.merged import UpsertTable
from tickerloom.streaming.runner import on_each_batch

_SCORES_SCHEMA = schema(
    ticker=STRING, trade_date=DATE, prediction=DOUBLE, score_id=LONG
)
_PICKS_SCHEMA = schema(
    trade_date=DATE,
    daily_rank=LONG,
    ticker=STRING,
    prediction=DOUBLE,
    position_weight=DOUBLE,
)


def get_picks_table(spark: SparkSession, store_path: str) -> UpsertTable:
    """Return the output table of :func:`maintain_picks`."""
    return UpsertTable(
        spark, f"{store_path}/picks", _PICKS_SCHEMA, ("trade_date", "daily_rank")
    )


def maintain_picks(
    scores: DataFrame, bars_df: DataFrame, store_path: str, top_n: int = TOP_N
) -> DataStreamWriter:
    """After each micro-batch of scores, recompute picks for the affected dates from the tradable bars in ``bars_df``.

    All current scores are stored, not just the picks, because a revision can promote a previously unselected ticker.
    Scores and bars are partitioned by date, so each batch reads only the partitions that cover its dates.
    """
    spark = scores.sparkSession
    scores_table = UpsertTable(spark, f"{store_path}/scores", _SCORES_SCHEMA, PANEL_KEY)
    picks_table = get_picks_table(spark, store_path)
    bars_table = UpsertTable(
        spark, scratch_path(spark, "tradable"), bars_df.schema, PANEL_KEY
    )
    bars_table.merge(bars_df, replaces=bars_table.read())

    def process_batch(batch_df: DataFrame, _: int) -> None:
        scores_table.recover()
        picks_table.recover()
        incoming_df = materialize(latest_scores(batch_df), "incoming-scores")
        existing_df = scores_table.matching(incoming_df, PANEL_KEY)
        scores_table.merge(
            deduplicate_by_version(
                incoming_df.unionByName(existing_df), PANEL_KEY, "score_id"
            ),
            replaces=existing_df,
        )

        dates_df = materialize(
            incoming_df.select("trade_date").distinct(), "touched-dates"
        )
        candidates_df = scored_panel(
            scores_table.matching(dates_df, ["trade_date"]),
            bars_table.matching(dates_df, ["trade_date"]),
        )
        new_picks_df = daily_picks(candidates_df, top_n).withColumn(
            "daily_rank", F.col("daily_rank").cast("long")
        )
        picks_table.merge(
            new_picks_df,
            replaces=picks_table.read().join(dates_df, "trade_date", "left_semi"),
        )

    return on_each_batch(scores, store_path, process_batch)
