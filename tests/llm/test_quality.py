import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_columns_preserved,
    create_corpus_df,
    generate_text,
    collect_sorted_rows,
    split_words,
    values,
    with_conflicting_columns,
)
from tickerloom.llm import queries
from tickerloom.llm.importance import ResamplingConfig, importance_resample
from tickerloom.llm.quality_rules import QualityRules, apply_quality_rules

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
CLEAN_TEXTS = [generate_text(i, 60 + i) for i in range(200)]
TRUSTED_TEXTS = [generate_text(("trusted", i), 200) for i in range(200)]
# Synthetic text, deliberately corrupted with symbols.
LOW_QUALITY_TEXTS = [
    generate_text(("junk", i), 120).replace(" ", separator)
    for i, separator in enumerate(["### ", "!! ", " | "] * 10)
]


def compute_expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def extract_suffixes(words: list[str]) -> list[str]:
    return [f"-{word[-2:]}" for word in words]


def compute_expected_log_weights(
    texts: list[str], trusted_texts: list[str], extract_ngrams
) -> list[float]:
    raw_counts, target_counts = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text.split()))
        for corpus in (texts, trusted_texts)
    )
    scale = target_counts.total() / raw_counts.total()
    return [
        sum(
            math.log((target_counts[ngram] + 5) / (raw_counts[ngram] * scale + 5))
            for ngram in extract_ngrams(text.split())
        )
        for text in texts
    ]


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A\t", "#é😀", "\n", "\r\n", " ", "<|> ", "\x0b"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(200)
    ] + ["a a a", "a a a a"]
    result = collect_sorted_rows(
        apply_quality_rules(create_corpus_df(spark, texts), create_corpus_df(spark, []))
    )
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in result] == [
        compute_expected_counts(text) for text in texts
    ]
    assert all(
        row["log_ratio"] == 0 and row["kept"] != row["base_failed"] for row in result
    )


def test_log_ratio_matches_unhashed_models(spark):
    def extract_ngrams(words: list[str]) -> list:
        return [*words, *zip(words, [*words[1:], None]), *extract_suffixes(words)]

    texts = [generate_text(seed, 40, 6) for seed in range(20)]
    trusted_texts = [generate_text(seed, 40, 4) for seed in range(20, 30)]
    expected = (
        np.array(compute_expected_log_weights(texts, trusted_texts, extract_ngrams))
        / 120
    )
    actual = values(
        apply_quality_rules(
            create_corpus_df(spark, texts), create_corpus_df(spark, trusted_texts)
        ),
        "log_ratio",
    )
    assert actual == pytest.approx(expected, abs=1e-3)


def test_importance_weights_match_unhashed_models(spark):
    def extract_ngrams(words: list[str]) -> list:
        tokens = [
            word if word != previous_word else "again"
            for previous_word, word in zip([None, *words], words)
        ]
        return [*tokens, *zip(tokens, tokens[1:]), *extract_suffixes(words)]

    texts = [generate_text(seed, 40, 6) for seed in range(20)]
    trusted_texts = [generate_text(seed, 40, 4) for seed in range(20, 30)]
    actual = values(
        importance_resample(
            create_corpus_df(spark, texts), create_corpus_df(spark, trusted_texts)
        ),
        "log_weight",
    )
    assert actual == pytest.approx(
        compute_expected_log_weights(texts, trusted_texts, extract_ngrams)
    )


@pytest.mark.parametrize("judge", [apply_quality_rules, importance_resample])
@pytest.mark.parametrize(
    "junk",
    [[], [*LOW_QUALITY_TEXTS, *(f"w{i} " * 90 for i in range(30))]],
    ids=["clean", "dirty"],
)
def test_rejects_low_quality_text_and_keeps_unseen_clean_text(spark, judge, junk):
    kept_flags = values(
        judge(
            create_corpus_df(spark, CLEAN_TEXTS + junk),
            create_corpus_df(spark, TRUSTED_TEXTS),
        ),
        "kept",
    )
    assert kept_flags == [True] * len(CLEAN_TEXTS) + [False] * len(junk)


def test_gumbel_top_k_sampling_is_proportional_to_weights_and_deterministic(spark):
    docs_df = create_corpus_df(spark, ["good", "poor"] * 5000)
    trusted_df = create_corpus_df(spark, ["good", "good", "good", "poor"] * 500)
    sampled_df = importance_resample(
        docs_df, trusted_df, ResamplingConfig(size=600)
    ).filter("kept")
    text_counts = Counter(values(sampled_df, "text"))
    # The unigram and suffix features each favour "good" by 3:1.
    assert text_counts.total() == 600 and text_counts["good"] / 600 == pytest.approx(
        9 / 10, abs=0.04
    )
    rerun_df = importance_resample(
        docs_df.repartition(3), trusted_df, ResamplingConfig(size=600)
    ).filter("kept")
    assert values(rerun_df, "doc_id") == values(sampled_df, "doc_id")


@pytest.mark.parametrize("judge", [apply_quality_rules, importance_resample])
def test_handles_edge_case_rows(spark, judge):
    rows = [
        (1, None),
        (2, ""),
        (3, CLEAN_TEXTS[0]),
        (3, CLEAN_TEXTS[0]),
        (4, generate_text("long", 100_000, 10**9)),
        (None, CLEAN_TEXTS[1]),
    ]
    docs_df = create_corpus_df(spark, rows)
    result = assert_columns_preserved(
        judge(with_conflicting_columns(docs_df), docs_df), "kept"
    )
    assert [row["kept"] for row in result] == [False, False, True, True, True, True]


def test_thresholds_are_inclusive_and_ties_at_cutoff_are_kept(spark):
    half_repeated_df = create_corpus_df(spark, [(1, "a b c 1 2 3 a b c 4 5 6")] * 2)
    rules = QualityRules(min_words=12, min_log_ratio=0.0)
    assert values(
        apply_quality_rules(half_repeated_df, half_repeated_df, rules), "kept"
    ) == [True, True]
    assert values(
        importance_resample(
            half_repeated_df, create_corpus_df(spark, []), ResamplingConfig(size=1)
        ),
        "kept",
    ) == [True, True]


@pytest.mark.parametrize("judge", [apply_quality_rules, importance_resample])
def test_handles_empty_input(spark, judge):
    assert (
        judge(create_corpus_df(spark, []), create_corpus_df(spark, [])).collect() == []
    )


def test_rules_query_is_correct_and_avoids_python_udfs_and_shuffles(
    spark, delivered_dir
):
    scored_df = queries.quality_rules(spark, delivered_dir)
    texts = values(queries.load_table(spark, delivered_dir, "documents"), "text")
    assert [
        tuple(row[name] for name in COUNT_COLUMNS)
        for row in collect_sorted_rows(scored_df)
    ] == [compute_expected_counts(text) for text in texts]
    assert not re.search(
        "Python|Arrow|Exchange",
        scored_df._jdf.queryExecution().executedPlan().toString(),
    )
    labelled_df = scored_df.filter("n_words >= 50").join(
        queries.load_table(spark, delivered_dir, "labels"), "doc_id"
    )
    assert np.mean([row.kept == row.quality for row in labelled_df.collect()]) > 0.98


def test_classifier_query_agrees_with_labels(spark, delivered_dir):
    labels_df = queries.load_table(spark, delivered_dir, "labels")
    labelled_rows = (
        queries.quality_classifier(spark, delivered_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.kept == row.quality for row in labelled_rows]) > 0.98
