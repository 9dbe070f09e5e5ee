"""A market-specific lexicon, learned by ridge regression of the next market return on headline tokens."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.stats import sample_std
from tickerloom.functions.text import extract_words
from tickerloom.operators.cross_section import market_returns
from tickerloom.operators.indicators import log_return
from tickerloom.runtime.scratch import materialize
from tickerloom.runtime.sizing import is_broadcastable, repartition_if_small

# A loss reduction below this fraction of the label variance is rounding error.
_EPSILON = 1e-20


@dataclass(frozen=True)
class WordModelConfig:
    """Ridge regression settings. ``penalty`` is the L2 regularization strength relative to the mean squared error.

    ``min_headlines`` is the minimum document frequency for a token to get a weight. The fit converges once the upper
    bound on the remaining loss reduction is at most ``tolerance`` times the reduction achieved so far.
    """

    penalty: float = 0.001
    min_headlines: int = 5
    tolerance: float = 0.005

    def __post_init__(self) -> None:
        if self.penalty <= 0:
            raise ValueError(f"The penalty must be positive, not {self.penalty}.")


def labelled_headlines(
    headlines: DataFrame, panel: DataFrame, max_lookahead_days: int = 7
) -> DataFrame:
    """Return each headline's distinct ``tokens``, with the next market return as its ``label``.

    Headlines with no market return within ``max_lookahead_days`` are dropped.
    """
    market = market_returns(log_return(panel))
    candidates = market.withColumn(
        "wait", F.explode(F.sequence(F.lit(1), F.lit(max_lookahead_days)))
    )
    news_date = F.date_sub("trade_date", "wait").alias("news_date")
    labels = candidates.groupBy(news_date).agg(
        F.min_by("market_return", "wait").alias("label")
    )
    # Safe to broadcast: there is at most one label per date.
    labelled = repartition_if_small(headlines, "headline_id").join(
        F.broadcast(labels), "news_date"
    )
    return labelled.select(
        "headline_id",
        F.array_distinct(extract_words(F.lower("title"))).alias("tokens"),
        "label",
    )


def learn_word_weights(
    labelled: DataFrame, config: WordModelConfig = WordModelConfig()
) -> DataFrame:
    """Fit the ridge regression and return each token's ``headline_count`` and ``token_weight``.

    The prediction for a headline is ``intercept`` plus the sum of its token weights.

    The normal equations are solved by conjugate gradient with a Jacobi preconditioner. Every vector is a column of the
    vocabulary DataFrame, so the vocabulary can be any size: only a few aggregates are collected to the driver.
    """
    documents = materialize(labelled, "labelled")
    n_docs, mean, std = documents.agg(
        F.count("*"), F.avg("label"), sample_std("label")
    ).first()
    occurrences = documents.select("label", F.explode("tokens").alias("token"))
    counts = occurrences.groupBy("token").agg(
        F.count("*").alias("headline_count"),
        F.try_divide(F.sum(F.col("label") - mean), F.lit(n_docs)).alias("residual"),
    )
    vocabulary = materialize(
        counts.where(F.col("headline_count") >= config.min_headlines), "vocabulary"
    )
    vocabulary = vocabulary.withColumns(
        {"token_weight": F.lit(0.0), "direction": F.lit(0.0)}
    )

    weight, residual, direction = map(F.col, ("token_weight", "residual", "direction"))
    doc_freq = F.col("headline_count") / max(n_docs, 1)
    scaled = residual / (doc_freq * (1 - doc_freq) + config.penalty)
    loss_reduction, prev_rho = 0.0, float("inf")
    while std:
        sums = vocabulary.agg(
            *map(
                F.sum,
                (
                    residual**2,
                    residual * scaled,
                    doc_freq * scaled,
                    doc_freq * direction,
                ),
            )
        )
        residual_norm_sq, rho, mean_scaled, mean_direction = sums.first()
        # The L2 penalty makes the loss strongly convex, which bounds the remaining loss reduction.
        if (
            (residual_norm_sq or 0.0) / config.penalty
            <= config.tolerance * loss_reduction + _EPSILON * std**2
        ):
            break
        beta, prev_rho = rho / prev_rho, rho
        vocabulary = _with_gram_product(
            documents, vocabulary.withColumn("direction", scaled + direction * beta)
        )
        mean_score = mean_scaled + mean_direction * beta
        hessian_product = (
            F.col("overlap") / n_docs
            - doc_freq * mean_score
            + direction * config.penalty
        )
        step = rho / vocabulary.agg(F.sum(direction * hessian_product)).first()[0]
        updates = {
            "token_weight": weight + direction * step,
            "residual": residual - hessian_product * step,
        }
        vocabulary = vocabulary.withColumns(updates).drop("overlap")
        loss_reduction = loss_reduction + step * rho

    intercept = (
        F.lit(mean).cast("double") - vocabulary.agg(F.sum(doc_freq * weight)).scalar()
    )
    return vocabulary.select(
        "token", "headline_count", "token_weight", intercept.alias("intercept")
    )


def _with_gram_product(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``overlap``, the product of the token co-occurrence (Gram) matrix and the ``direction`` vector."""
    directions = vocabulary.select("token", "direction")
    scores = (
        _scores_by_broadcast
        if is_broadcastable(directions)
        else _scores_by_shuffle_join
    )(documents, directions)
    return materialize(
        vocabulary.join(
            scores.groupBy("token").agg(F.sum("score").alias("overlap")), "token"
        ),
        "words",
    )


def _scores_by_broadcast(documents: DataFrame, directions: DataFrame) -> DataFrame:
    """Sum headline scores per token in each partition, broadcasting the vocabulary to avoid shuffling headlines."""
    directions_bc = documents.sparkSession.sparkContext.broadcast(directions.toArrow())

    def sum_scores_by_token(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokens = directions_bc.value["token"].combine_chunks()
        direction = directions_bc.value["direction"].to_numpy()
        index = pd.Index(tokens.to_pandas())
        sums = np.zeros(len(tokens))
        seen = np.zeros(len(tokens), bool)
        for batch in batches:
            encoded = pc.list_flatten(batch["tokens"]).dictionary_encode("encode")
            token_idx = index.get_indexer(encoded.dictionary.to_pandas())[
                encoded.indices.to_numpy()
            ]
            doc_idx = pc.list_parent_indices(batch["tokens"]).to_numpy()[token_idx >= 0]
            token_idx = token_idx[token_idx >= 0]
            sums += np.bincount(
                token_idx,
                np.bincount(doc_idx, direction[token_idx])[doc_idx],
                len(tokens),
            )
            seen[token_idx] = True
        yield pa.record_batch({"token": tokens, "score": sums}).filter(seen)

    return documents.select("tokens").mapInArrow(
        sum_scores_by_token, "token string, score double"
    )


def _scores_by_shuffle_join(documents: DataFrame, directions: DataFrame) -> DataFrame:
    """Return each headline's score once per token, using a shuffle join for vocabularies too large to broadcast.

    Both sides are materialized, so Spark can split the skewed partitions of frequent tokens.
    """
    weighted = documents.select("headline_id", F.explode("tokens").alias("token")).join(
        directions, "token"
    )
    headlines = weighted.groupBy("headline_id").agg(
        F.sum("direction"), F.collect_list("token")
    )
    return headlines.toDF("headline_id", "score", "tokens").select(
        "score", F.explode("tokens").alias("token")
    )
