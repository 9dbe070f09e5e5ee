import random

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
from tickerloom.llm.line_dedup import remove_repeated_runs


def brute_force(texts: list[str], min_lines: int) -> list[tuple[str, list[int]]]:
    seen, results = set(), []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        non_blank_lines = [
            (i, line.strip()) for i, line in enumerate(lines) if line.strip()
        ]
        for size in range(1, min_lines + 1):
            for start in range(len(non_blank_lines) - size + 1):
                line_indices, run = zip(*non_blank_lines[start : start + size])
                if (
                    size in (min_lines, len(non_blank_lines))
                    or len(split_words(" ".join(run))) > 50
                ):
                    if run in seen:
                        removed_indices.update(
                            range(line_indices[0], line_indices[-1] + 1)
                        )
                    seen.add(run)
        results.append(
            (
                "\n".join(
                    line for i, line in enumerate(lines) if i not in removed_indices
                ),
                sorted(removed_indices),
            )
        )
    return results


def collect_dedup_results(df) -> list[tuple[str, list[int]]]:
    return [(row["text"], row["removed_lines"]) for row in collect_sorted_rows(df)]


@pytest.mark.parametrize("min_lines", [1, 3, 4])
def test_winnowing_detects_all_repeated_runs(spark, min_lines):
    rng = random.Random(min_lines)
    lines = ["a", "b", "c", "d", "e", " a\r", "", "  "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(16))) for _ in range(80)]
    assert collect_dedup_results(
        remove_repeated_runs(create_corpus_df(spark, texts), min_lines)
    ) == brute_force(texts, min_lines)


@pytest.mark.parametrize("min_lines", [2, 3, 4])
def test_matches_brute_force_for_varying_line_lengths(spark, min_lines):
    rng = random.Random(min_lines)
    lines = [
        generate_text(seed, n_words)
        for seed, n_words in enumerate(
            [0, 0, 1, 1, 16, 17, 17, 24, 25, 25, 26, 26, 49, 50, 51]
        )
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(8))) for _ in range(300)]
    assert collect_dedup_results(
        remove_repeated_runs(create_corpus_df(spark, texts), min_lines)
    ) == brute_force(texts, min_lines)


@pytest.mark.parametrize(
    "lengths, goes",
    [([51], True), ([50], False), ([25, 26], True), ([50, 1], True), ([25, 25], False)],
)
def test_removes_one_or_two_line_runs_over_fifty_words(spark, lengths, goes):
    run = "\n\n".join(
        generate_text(seed, n_words) for seed, n_words in enumerate(lengths)
    )
    texts = [f"top\n{run}", f"above\n{run}\nbelow", run]
    expected = [texts[0], "above\nbelow", ""] if goes else texts
    assert (
        values(remove_repeated_runs(create_corpus_df(spark, texts)), "text") == expected
    )


def test_removes_exact_duplicate_text_regardless_of_line_count(spark):
    texts = ["a", "a\nb", "b", generate_text("long", 2000)]
    assert values(
        remove_repeated_runs(create_corpus_df(spark, texts + texts)), "text"
    ) == texts + [""] * len(texts)


def test_detects_run_when_fingerprint_first_occurs_outside_it(spark):
    texts = ["a\nx1\nx2\nb\nx3\nx4\nc\nx5\nx6", "a\nb\nc", "before\na\n\nb\nc\nafter"]
    assert values(remove_repeated_runs(create_corpus_df(spark, texts)), "text") == [
        *texts[:2],
        "before\nafter",
    ]


def test_handles_edge_case_rows(spark):
    run = "a\nb\nc"
    long_text = "\n".join(map(str, range(60_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, run),
        (3, run),
        (4, long_text),
        (5, f"{long_text}\nend"),
        (None, f"own\n{run}"),
    ]
    result = assert_columns_preserved(
        remove_repeated_runs(with_conflicting_columns(create_corpus_df(spark, rows)))
    )
    assert [row["text"] for row in result] == [
        None,
        "",
        run,
        run,
        long_text,
        "end",
        "own",
    ]
    assert result[0]["removed_lines"] == []


def test_deduplicates_run_across_texts_with_same_id(spark):
    texts = set(
        values(
            remove_repeated_runs(
                create_corpus_df(spark, [(1, "x\na\nb\nc"), (1, "a\nb\nc\ny")])
            ),
            "text",
        )
    )
    assert texts in ({"x", "a\nb\nc\ny"}, {"x\na\nb\nc", "y"})


def test_handles_empty_input(spark):
    assert remove_repeated_runs(create_corpus_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, delivered_dir):
    texts = values(queries.load_table(spark, delivered_dir, "documents"), "text")
    assert collect_dedup_results(
        queries.line_dedup(spark, delivered_dir)
    ) == brute_force(texts, 3)
