"""Corpus-wide deduplication of runs of consecutive lines using winnowing.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
Identical runs have the same minimum line hash, so fingerprinting each window's minimum detects every duplicate that
spans a window. Shorter duplicates are detected by their longest line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.arrays import let
from tickerloom.llm.documents import (
    KEY_COLUMNS,
    WHITE_SPACE,
    join_results,
    select_with_key,
    extract_words,
)
from tickerloom.runtime.scratch import materialize


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, word_threshold: int = 50
) -> DataFrame:
    """Deduplicate long runs of lines, keeping the first occurrence by ``doc_id`` and line number.

    A run is long if it has at least ``min_lines`` lines or more than ``word_threshold`` words. A duplicate of an entire
    earlier text is removed regardless of length.

    Lines are trimmed before comparison. Blank lines neither count towards nor break a run, and are removed if they fall
    inside a removed run. Returns all rows, with the remaining ``text`` and ``removed_lines``, the zero-based numbers of
    the removed lines in the original text.

    Null or empty texts are unchanged, texts of any length are processed in full, and a text with all lines removed
    becomes empty. Null ids sort last. Rows with the same id and text count as one document and get the same result;
    different texts with the same id are ordered by hash. Empty input produces empty output, and other columns pass
    through.
    """
    if min_lines < 1:
        raise ValueError(f"A run has at least one line, not {min_lines}.")
    doc_fingerprints = let(
        _hash_lines(F.col("text")),
        lambda lines: _winnow(lines, min_lines, word_threshold),
    )
    fingerprints = materialize(
        select_with_key(docs, F.inline(doc_fingerprints)), "fingerprints"
    )
    runs = materialize(
        _extend_matches(
            _find_duplicate_fingerprints(fingerprints), min_lines, word_threshold
        ),
        "runs",
    )
    lines_to_remove = (
        _find_duplicate_runs(runs)
        .groupBy(*KEY_COLUMNS)
        .agg(_collect_line_numbers().alias("lines"))
    )
    return join_results(
        docs,
        lines_to_remove,
        lambda result: _remove_lines(F.col("text"), result["lines"]),
    )


def _hash_lines(text: Column) -> Column:
    """Return the line number, hash and word count of each non-blank line."""

    def hash_line(line: Column, line_number: Column) -> Column:
        digest = F.xxhash64(F.btrim(line, F.lit(WHITE_SPACE)))
        return F.struct(
            line_number.alias("number"),
            digest.alias("hash"),
            F.size(extract_words(line)).alias("words"),
        )

    return F.filter(
        F.transform(F.split(text, "\n"), hash_line),
        lambda line: line["hash"] != F.xxhash64(F.lit("")),
    )


def _winnow(lines: Column, window_size: int, word_threshold: int) -> Column:
    """Select fingerprint lines, each with ``window_size - 1`` lines of context on both sides.

    Selects the minimum-hash line of each window, any line that could be the longest in a shorter run of more than
    ``word_threshold`` words, and every line of a text shorter than one window.
    """

    def window_argmin(start: Column) -> Column:
        hashes = F.array(
            *(lines[start + offset]["hash"] for offset in range(window_size))
        )
        return start + F.array_position(hashes, F.array_min(hashes)).cast("int") - 1

    def select_short_run_anchor(line: Column, idx: Column) -> Column:
        return F.when(
            (line["words"].cast("long") * (window_size - 1) > word_threshold)
            | (F.size(lines) < window_size),
            idx,
        )

    def build_fingerprint(idx: Column) -> Column:
        context = F.array(
            *(
                F.get(lines, idx + offset)
                for offset in range(1 - window_size, window_size)
            )
        )
        return F.struct(
            lines[idx]["hash"].alias("fingerprint"), context.alias("around")
        )

    starts = F.when(
        F.size(lines) >= window_size, F.sequence(F.lit(0), F.size(lines) - window_size)
    )
    minima = F.coalesce(F.transform(starts, window_argmin), F.array())
    return F.transform(
        F.array_union(
            minima, F.filter(F.transform(lines, select_short_run_anchor), F.isnotnull)
        ),
        build_fingerprint,
    )


def _find_duplicate_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Return the rows whose fingerprint occurs more than once.

    The set of duplicate fingerprints grows with the corpus, so it is never broadcast. Materializing it lets Spark split
    skewed join keys.
    """
    duplicates = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter(F.col("count") > 1)
        .select("fingerprint")
    )
    return fingerprints.join(
        materialize(duplicates, "shared").hint("shuffle_hash"),
        "fingerprint",
        "left_semi",
    )


def _extend_matches(
    matches: DataFrame, window_size: int, word_threshold: int
) -> DataFrame:
    """Expand each match into every surrounding run of ``window_size`` lines in which it has the minimum hash.

    A longer duplicate is the union of these overlapping runs, so it is covered end to end. A shorter run is anchored on
    its longest line, and qualifies if it has more than ``word_threshold`` words or spans the entire text.
    """
    slices = [
        F.slice("around", window_size - offset, size)
        for size in range(1, window_size + 1)
        for offset in range(size)
    ]
    run, context = F.col("run"), F.col("around")
    first = run[0]["number"]
    last = F.element_at(run, -1)["number"]
    is_min_hash = F.array_min(run["hash"]) == F.col("fingerprint")
    is_longest_line = F.array_max(run["words"]) == context[window_size - 1]["words"]
    has_enough_words = (
        F.aggregate(run["words"], F.lit(0), lambda acc, count: acc + count)
        > word_threshold
    )
    is_whole_text = F.size(run) == F.size(F.array_compact(context))
    is_eligible = F.when(F.size(run) == window_size, is_min_hash).otherwise(
        is_longest_line & (has_enough_words | is_whole_text)
    )
    runs = matches.withColumn("run", F.explode(F.array(*slices))).filter(
        first.isNotNull() & last.isNotNull() & is_eligible
    )
    location = F.struct(*KEY_COLUMNS, first.alias("first"), last.alias("last"))
    return runs.select(run["hash"].alias("hashes"), location.alias("place"))


def _find_duplicate_runs(runs: DataFrame) -> DataFrame:
    """Return every occurrence of a run after its first. Joining only to the earliest avoids a quadratic self-join."""
    run_stats = runs.groupBy("hashes").agg(
        F.min("place").alias("earliest"), F.count("*").alias("occurrences")
    )
    earliest = materialize(run_stats.filter(F.col("occurrences") > 1), "earliest").hint(
        "shuffle_hash"
    )
    return (
        runs.join(earliest, "hashes")
        .filter(F.col("place") > F.col("earliest"))
        .select("place.*")
    )


def _collect_line_numbers() -> Column:
    return F.sort_array(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last"))))
    )


def _remove_lines(text: Column, lines_to_remove: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        lines_to_keep = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), lines_to_remove
        )
        return F.concat_ws(
            "\n", F.transform(lines_to_keep, lambda line_number: lines[line_number])
        )

    return F.struct(
        F.when(lines_to_remove.isNull(), text)
        .otherwise(let(F.split(text, "\n"), join_remaining_lines))
        .alias("text"),
        F.coalesce(lines_to_remove, F.array()).alias("removed_lines"),
    )
