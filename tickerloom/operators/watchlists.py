"""Operators for watchlists, the small ticker universes that researchers compare side by side."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tickers on more lists than this are salted across several buckets, so no single task handles their whole fan-out.
LISTS_PER_SALT_BUCKET = 500


def watchlist_members(watchlists: DataFrame) -> DataFrame:
    """Return the distinct, non-null ``(list_id, ticker)`` pairs."""
    return watchlists.select("list_id", "ticker").dropna().distinct()


def largest_watchlist_tickers(watchlists: DataFrame) -> list[str]:
    """Return the sorted tickers of the largest watchlist, breaking ties by lowest ``list_id``."""
    members = watchlist_members(watchlists)
    largest_list = (
        members.groupBy("list_id").count().orderBy(F.desc("count"), "list_id").limit(1)
    )
    return sorted(row.ticker for row in members.join(largest_list, "list_id").collect())


def fan_out_to_watchlists(
    members: DataFrame, df: DataFrame, lists_per_bucket: int = LISTS_PER_SALT_BUCKET
) -> DataFrame:
    """Join each row of ``df`` to every watchlist containing its ticker, salting hot tickers to reduce skew."""
    bucket_counts = members.groupBy("ticker").agg(
        F.ceil(F.count("*") / lists_per_bucket).alias("shares")
    )
    hot_keys = bucket_counts.filter(F.col("shares") > 1)
    buckets = F.coalesce("shares", F.lit(1))
    salted_members = members.join(hot_keys, "ticker", "left").withColumn(
        "share", F.pmod(F.xxhash64("list_id"), buckets)
    )
    salted_df = df.join(hot_keys, "ticker", "left").withColumn(
        "share", F.explode(F.sequence(F.lit(0), buckets - 1))
    )
    return (
        salted_members.drop("shares")
        .join(salted_df.drop("shares"), ["ticker", "share"])
        .drop("share")
    )
