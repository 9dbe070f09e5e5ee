"""A quality classifier that uses importance resampling to select documents resembling a trusted corpus.

Implements DSIR from Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.batches import (
    hash_words,
    mix_bits,
    make_text_udf,
    get_bytes_and_offsets,
    slice_by_bytes,
    hash_windows,
)
from tickerloom.llm.documents import hash_to_uniform, with_struct_fields
from tickerloom.llm.large_groups import kth_largest
from tickerloom.runtime.scratch import materialize

# Replaces the hash of a word that repeats the previous word, so all consecutive repeats map to a single feature.
_REPEAT_MARKER = np.uint64(1)


@dataclass(frozen=True)
class ResamplingConfig:
    """Sample size and hyperparameters for the two generative models.

    If ``size`` is None, it defaults to the number of documents with a log weight of at least ``min_log_ratio`` per
    n-gram, i.e. those about as likely under the trusted model as under the corpus model. A clean corpus is then kept
    almost entirely. ``smoothing`` is the pseudocount added to every bucket, on the scale of the trusted corpus.
    """

    size: int | None = None
    min_log_ratio: float = -0.4
    buckets: int = 1 << 16
    smoothing: float = 5.0
    seed: int = 0


def importance_resample(
    docs: DataFrame,
    trusted: DataFrame,
    resampling: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Sample documents without replacement, weighted by the likelihood ratio of the ``trusted`` and ``docs`` models.

    Both models are bags of hashed unigrams, bigrams and word suffixes. Returns all rows, with ``n_grams``,
    ``log_weight`` (the log-likelihood ratio), ``draw`` (``log_weight`` plus Gumbel noise) and ``kept`` (whether
    ``draw`` is in the top k). The noise is derived from the seed, id and text, so results are deterministic.

    Null or empty texts have a log weight of 0 and a null ``draw``, and are never kept. Texts are never truncated, and a
    null id is treated like any other id. Rows with the same id and text tie, and all ties at the cutoff are kept. If
    ``trusted`` has no words, all weights are equal. Empty input produces empty output, and other columns pass through.
    """
    log_ratios = _compute_log_ratios(docs, trusted, resampling)
    log_weight_udf = make_text_udf(
        lambda texts: _compute_log_weights(texts, log_ratios),
        "n_grams long, log_weight double",
    )
    gumbel = -F.log(-F.log(hash_to_uniform(F.lit(resampling.seed), "doc_id", "text")))
    scored = with_struct_fields(docs, log_weight_udf("text")).withColumn(
        "draw", F.when(F.col("n_grams") > 0, F.col("log_weight") + gumbel)
    )
    # Recomputing the weights is cheaper than shuffling the texts to join them to the materialized scores.
    cutoff = _compute_sampling_threshold(
        materialize(scored.select("n_grams", "log_weight", "draw"), "draws"), resampling
    )
    return scored.withColumn(
        "kept", F.coalesce(F.col("draw") >= F.lit(cutoff), F.lit(False))
    )


def _compute_sampling_threshold(
    scores: DataFrame, resampling: ResamplingConfig
) -> float | None:
    sample_size = resampling.size
    if sample_size is None:
        sample_size = scores.filter(
            F.try_divide("log_weight", "n_grams") >= resampling.min_log_ratio
        ).count()
    return kth_largest(scores, "draw", sample_size) if sample_size > 0 else None


def _compute_log_ratios(
    docs: DataFrame, trusted: DataFrame, resampling: ResamplingConfig
) -> np.ndarray:
    raw_counts, target_counts = (
        _count_buckets(corpus, resampling.buckets) for corpus in (docs, trusted)
    )
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return np.log(
        (target_counts + resampling.smoothing)
        / (expected_counts + resampling.smoothing)
    )


def _count_buckets(corpus: DataFrame, n_buckets: int) -> np.ndarray:
    """Count the corpus's n-grams per hash bucket. Partial and final results both have at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                counts += np.bincount(
                    _hash_ngrams(batch["text"][rows], n_buckets)[0], minlength=n_buckets
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = corpus.select("text").mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), n_buckets)


def _hash_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source row index of every n-gram.

    Symbols appended to every word get spread across all unigram buckets, so each word's last two bytes are also hashed
    to detect them.
    """
    words = hash_words(texts)
    rows = words.rows
    repeat_idx = np.flatnonzero((np.diff(words.hashes) == 0) & (np.diff(rows) == 0)) + 1
    words.hashes[repeat_idx] = _REPEAT_MARKER
    bigrams, words_left = hash_windows(words, 2)
    data = get_bytes_and_offsets(texts)[0]
    last_idx = words.byte_ends - 1
    suffixes = mix_bits(
        (data[last_idx - 1].astype(np.uint64) << 8) * (last_idx > words.byte_starts)
        + data[last_idx]
    )
    hashes = np.concatenate((words.hashes, suffixes, bigrams[words_left > 1]))
    return (hashes % np.uint64(n_buckets)).view(np.int64), np.concatenate(
        (rows, rows, rows[words_left > 1])
    )


def _compute_log_weights(texts: pa.Array, log_ratios: np.ndarray) -> pa.Array:
    buckets, rows = _hash_ngrams(texts, len(log_ratios))
    n_grams = np.bincount(rows, minlength=len(texts))
    log_weights = np.bincount(rows, log_ratios[buckets], len(texts)).astype(float)
    return pa.StructArray.from_arrays([n_grams, log_weights], ["n_grams", "log_weight"])
