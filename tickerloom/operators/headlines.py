"""Filtering and profiling of the headlines in the news archive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.text import extract_words
from tickerloom.operators.frames import filter_date_range, normalize_date
from tickerloom.runtime.sizing import repartition_if_small

# Inclusive date range of the news under study.
NEWS_START = date(2020, 1, 31)
NEWS_END = date(2024, 12, 30)

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def clean_headlines(
    archive: DataFrame,
    start: date = NEWS_START,
    end: date = NEWS_END,
    formats: Sequence[str] = (),
) -> DataFrame:
    """Return titled headlines in the date range, replacing ``date_text`` with ``news_date``. Duplicates are kept."""
    parsed_df = normalize_date(
        archive.filter(_has_title()), into="news_date", formats=formats
    )
    if formats:
        return filter_date_range(parsed_df, "news_date", start, end).drop("date_text")
    # ISO dates sort lexicographically, and a string filter is pushed down to the scan, which can skip whole files.
    date_text = F.col("date_text")
    end_iso = end.isoformat()
    in_period = (date_text >= start.isoformat()) & (
        (date_text < end_iso) | date_text.startswith(end_iso)
    )
    return parsed_df.filter(in_period & F.isnotnull("news_date")).drop("date_text")


def headline_filter_counts(
    archive: DataFrame,
    by: Sequence[Column | str] = (),
    start: date = NEWS_START,
    end: date = NEWS_END,
    formats: Sequence[str] = (),
) -> DataFrame:
    """Count each headline once, either as kept or under the first reason :func:`clean_headlines` drops it."""
    news_date = F.col("news_date")
    outcome = (
        F.when(news_date.isNull(), "bad_date")
        .when(~F.coalesce(_has_title(), F.lit(False)), "no_title")
        .when(~news_date.between(start, end), "out_of_period")
        .otherwise("kept_rows")
    )
    classified_df = normalize_date(
        archive, into="news_date", formats=formats
    ).withColumn("fate", outcome)
    outcome_names = ("bad_date", "no_title", "out_of_period", "kept_rows")
    return classified_df.groupBy(*by).agg(
        F.count("*").alias("total_rows"),
        *(F.count_if(F.col("fate") == name).alias(name) for name in outcome_names)
    )


def lexicon_coverage(headlines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return occurrence, headline and day counts per token, with its ``valence`` if it is in the lexicon."""
    # Append the distinct tokens to each token list to get term and document frequency in one pass, with no shuffle by id.
    tokens_df = repartition_if_small(headlines, "headline_id").select(
        "news_date", extract_words(F.lower("title")).alias("tokens")
    )
    exploded_df = tokens_df.select(
        "*",
        F.posexplode(F.concat("tokens", F.array_distinct("tokens"))).alias(
            "at", "token"
        ),
    )
    is_occurrence = F.col("at") < F.size("tokens")
    daily_df = exploded_df.groupBy("token", "news_date").agg(
        F.count_if(is_occurrence).alias("uses"),
        F.count_if(~is_occurrence).alias("users"),
    )
    vocabulary_df = daily_df.groupBy("token").agg(
        F.sum("uses").alias("occurrences"),
        F.sum("users").alias("headline_count"),
        F.count("*").alias("day_count"),
    )
    return vocabulary_df.join(lexicon, "token", "left")


def approx_distinct_headlines(headlines: DataFrame) -> DataFrame:
    """Return exact headline counts and approximate distinct title counts per day, month, year and overall.

    HyperLogLog sketches are built once per day and merged for the longer periods.
    """
    daily_df = (
        headlines.select("news_date", F.xxhash64("title").alias("fingerprint"))
        .groupBy("news_date")
        .agg(
            F.count("*").alias("headlines"),
            F.hll_sketch_agg("fingerprint", _SKETCH_BITS).alias("sketch"),
        )
    )
    date_str = F.col("news_date").cast("string")
    labels = {
        "day": date_str,
        "month": F.substring(date_str, 1, 7),
        "year": F.substring(date_str, 1, 4),
        "all": F.lit("all"),
    }
    periods = F.array(
        *(
            F.struct(F.lit(grain).alias("grain"), label.alias("period_label"))
            for grain, label in labels.items()
        )
    )
    headline_count = F.sum("headlines")
    distinct_estimate = F.least(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")), headline_count
    )
    return (
        daily_df.select(F.inline(periods), "headlines", "sketch")
        .groupBy("grain", "period_label")
        .agg(
            headline_count.alias("headline_count"),
            distinct_estimate.alias("distinct_titles"),
        )
    )


def _has_title() -> Column:
    return F.col("title") != ""
