"""Document quality filters: count-based heuristics, then a likelihood ratio between trusted text and the corpus.

Uses only built-in Spark functions. The ratio follows Moore and Lewis, "Intelligent Selection of Language Model
Training Data" (2010), applied to hashed unigrams, bigrams and word suffixes.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.arrays import let
from tickerloom.llm.documents import (
    WORD_PATTERN,
    temp_column_name,
    with_struct_fields,
    extract_words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"

_WINDOW_WORDS = 3
_NGRAMS_PER_WORD = 3
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
# Log ratios are integer thousandths of a nat, so sums are exact and rounding error never affects the result.
_STEPS_PER_NAT = 1000


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and hyperparameters for the two n-gram models.

    ``min_log_ratio`` is in nats per n-gram. It is negative because clean text scores about 0 in a clean corpus.
    ``smoothing`` is the pseudocount added to every bucket, on the scale of the trusted text.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.4
    buckets: int = 1 << 16
    smoothing: float = 5.0


def apply_quality_rules(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Score every document against the ``text`` column of ``trusted``. Returns all rows, with these columns added:

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: the number of characters matching :data:`SYMBOL_PATTERN`;
    - ``n_dup_lines``: the number of lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: the number of words in three-word windows that occur more than once in the text;
    - ``base_failed``: whether the text has too few words or too many repeated words;
    - ``log_ratio``: the mean log-likelihood ratio per n-gram, of trusted text relative to ``docs``;
    - ``kept``: whether the base rules pass and the ratio meets its threshold.

    Null or empty text gets 0 for every metric and fails, and long text is never truncated. Thresholds are inclusive.
    Ids are ignored, so identical texts get identical results. If ``trusted`` has no words, every ratio is 0. Empty
    input produces empty output, and other columns pass through.
    """
    text = F.coalesce("text", F.lit(""))
    log_ratios = _compute_log_ratios(docs, trusted, rules)
    words_col = temp_column_name()
    windows_col = temp_column_name()
    sorted_windows_col = temp_column_name()
    df = _with_projection_barrier(docs, words_col, extract_words(text))
    df = _with_projection_barrier(df, windows_col, _encode_windows(F.col(words_col)))
    df = _with_projection_barrier(df, sorted_windows_col, F.sort_array(windows_col))
    metrics = let(
        F.col(words_col),
        lambda words: _compute_metrics(
            text, words, F.col(sorted_windows_col), log_ratios, rules.buckets
        ),
    )
    metrics_df = with_struct_fields(df, metrics).drop(
        words_col, windows_col, sorted_windows_col
    )
    n_words = F.col("n_words")
    failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return metrics_df.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (F.col("log_ratio") >= rules.min_log_ratio),
        }
    )


def _with_projection_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as a column in a step that Spark cannot collapse into the next projection.

    Inputs to higher-order functions are interpreted, so a sort compares boxed numbers one call at a time. As a separate
    step, the expression uses code generation and is evaluated once per row, however often later steps reference it.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def _ngram_buckets(word: Column, next_word: Column, n_buckets: int) -> list[Column]:
    """Return hash buckets for a word, the bigram it starts, and its two-byte suffix, which captures trailing symbols.

    The last word is paired with an end-of-text marker.
    """
    ngrams = (
        [word],
        [next_word, word],
        [F.lit(0), F.substring(word.cast("binary"), -2, 2)],
    )
    return [F.pmod(F.hash(*parts), F.lit(n_buckets)) for parts in ngrams]


def _shift_array(items: Column, offset: int) -> Column:
    """Drop the first ``offset`` elements. Zipping the result with ``items`` is cheaper than computing indices."""
    return F.slice(items, offset + 1, F.size(items))


def _compute_log_ratios(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules
) -> Column:
    """Compute the log ratio of each bucket's probability in ``trusted`` to its probability in ``docs``.

    The array is a constant in the query plan, so scoring needs neither a join nor a shuffle.
    """

    def count_by_bucket(corpus: DataFrame, count_col: str) -> DataFrame:
        words_df = _with_projection_barrier(
            corpus.select("text"), "words", extract_words("text")
        )
        exploded_df = words_df.select(
            "words", F.posexplode("words").alias("at", "word")
        )
        next_word = F.coalesce(F.get("words", F.col("at") + 1), F.lit(""))
        buckets = _ngram_buckets(F.col("word"), next_word, rules.buckets)
        return (
            exploded_df.select(F.explode(F.array(*buckets)).alias("bucket"))
            .groupBy("bucket")
            .agg(F.count("*").alias(count_col))
        )

    def compute_log_ratio(bucket_counts: Column) -> Column:
        expected = bucket_counts["raw"] * (
            F.col("trusted") / F.greatest("raw", F.lit(1))
        )
        ratio = (bucket_counts["trusted"] + rules.smoothing) / (
            expected + rules.smoothing
        )
        return F.round(F.log(ratio) * _STEPS_PER_NAT).cast("int")

    counts_df = docs.sparkSession.range(rules.buckets).toDF("bucket")
    counts_df = counts_df.join(count_by_bucket(docs, "raw"), "bucket", "left").join(
        count_by_bucket(trusted, "trusted"), "bucket", "left"
    )
    aggregated_df = counts_df.fillna(0).agg(
        F.sort_array(F.collect_list(F.struct("bucket", "raw", "trusted"))).alias(
            "cells"
        ),
        F.sum("raw").alias("raw"),
        F.sum("trusted").alias("trusted"),
    )
    serialized_ratios = aggregated_df.select(
        F.array_join(F.transform("cells", compute_log_ratio).cast("array<string>"), ",")
    ).first()[0]
    return F.split(F.lit(serialized_ratios), ",").cast("array<long>")


def _compute_metrics(
    text: Column,
    words: Column,
    sorted_windows: Column,
    log_ratios: Column,
    n_buckets: int,
) -> Column:
    def sum_log_ratios(lookup: Column) -> Column:
        def score_word(word: Column, next_word: Column) -> Column:
            unigram, bigram, suffix = _ngram_buckets(word, next_word, n_buckets)
            return lookup[unigram] + lookup[bigram] + lookup[suffix]

        word_ratios = F.zip_with(
            words, _shift_array(F.concat(words, F.array(F.lit(""))), 1), score_word
        )
        return F.aggregate(
            word_ratios, F.lit(0).cast("long"), lambda acc, ratio: acc + ratio
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    n_ngrams = F.greatest(F.size(words).cast("long") * _NGRAMS_PER_WORD, F.lit(1))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            lines,
            lambda text_lines: F.size(text_lines)
            - F.size(F.array_distinct(text_lines)),
        ),
        "n_repeat_words": _count_repeated_words(words, sorted_windows),
    }
    return F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        (let(log_ratios, sum_log_ratios) / _STEPS_PER_NAT / n_ngrams).alias(
            "log_ratio"
        ),
    )


def _encode_windows(words: Column) -> Column:
    """Encode each word window as an integer, with its hash in the upper bits and its position in the lower bits."""
    hashes = words
    for offset in range(1, _WINDOW_WORDS):
        hashes = F.zip_with(
            hashes, _shift_array(words, offset), lambda acc, word: F.xxhash64(acc, word)
        )
    full_window_hashes = F.slice(
        hashes, 1, F.greatest(F.size(words) - _WINDOW_WORDS + 1, F.lit(0))
    )
    return F.transform(
        full_window_hashes,
        lambda window_hash, start: F.shiftleft(window_hash, _POSITION_BITS).bitwiseOR(
            start
        ),
    )


def _count_repeated_words(words: Column, sorted_windows: Column) -> Column:
    """Count the words covered by repeated windows, given the sorted output of :func:`_encode_windows`.

    Only the few adjacent entries with equal hashes need to be compared as text.
    """

    def pair_if_same_hash(window: Column, next_window: Column) -> Column:
        return F.when(
            window.bitwiseOR(_POSITION_MASK) >= next_window,
            F.array(window, next_window),
        )

    def decode_window(window: Column) -> Column:
        start = window.bitwiseAND(_POSITION_MASK).cast("int")
        return F.concat_ws(
            " ",
            *(words[start + offset] for offset in range(_WINDOW_WORDS)),
            start.cast("string"),
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = F.zip_with(
            starts,
            _shift_array(starts, 1),
            lambda start, next_start: F.least(next_start - start, F.lit(_WINDOW_WORDS)),
        )
        return F.aggregate(gaps, F.lit(0), lambda acc, gap: acc + gap)

    pairs = F.filter(
        F.zip_with(sorted_windows, _shift_array(sorted_windows, 1), pair_if_same_hash),
        lambda pair: pair.isNotNull(),
    )
    candidates = F.array_distinct(F.flatten(pairs))
    repeated = _filter_duplicate_keys(
        F.transform(candidates, decode_window),
        lambda text: F.substring_index(text, " ", _WINDOW_WORDS),
    )
    starts = F.sort_array(
        F.transform(repeated, lambda text: F.substring_index(text, " ", -1).cast("int"))
    )
    return let(starts, count_covered_words)


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. Items must sort by their keys first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def has_duplicate(item: Column, index: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, index - 1))) | (
                key(item) == key(F.get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, has_duplicate)

    return let(F.sort_array(items), keep_adjacent_duplicates)
