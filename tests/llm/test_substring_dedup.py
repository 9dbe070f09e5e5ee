import random
import re
from collections import Counter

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
from tickerloom.llm.substring_dedup import UnitConfig, remove_repeated_units


def normalised(unit: str) -> tuple[str, ...]:
    return tuple(split_words(unit.lower()))


def keep_first_occurrences(
    texts: list[str], separator: str, min_words: int, min_documents: int
) -> list[list[str]]:
    document_frequency = Counter(
        unit
        for text in texts
        for unit in set(map(normalised, re.split(separator, text)))
    )
    seen, results = set(), []
    for text in texts:
        results.append([])
        if text in seen and len(split_words(text)) >= min_words:
            continue
        seen.add(text)
        for unit in re.split(separator, text):
            key = normalised(unit)
            if (
                key not in seen
                or len(key) < min_words
                and document_frequency[key] < min_documents
            ):
                results[-1] += split_words(unit)
            seen.add(key)
    return results


def assert_removed_spans_consistent(original: str, row: dict) -> None:
    removed_offsets = {
        i for span in row["removed_spans"] for i in range(span["start"], span["end"])
    }
    assert (
        "".join(char for i, char in enumerate(original) if i not in removed_offsets)
        == row["text"]
    )
    assert (
        len(split_words(original)) - len(split_words(row["text"]))
        == row["n_removed_words"]
    )


@pytest.mark.parametrize("min_documents", [3, 10, 30, 1000])
@pytest.mark.parametrize("line_breaks, separator", [(1, "\n"), (2, r"\n\s*\n")])
def test_block_dedup_matches_brute_force(spark, line_breaks, separator, min_documents):
    rng = random.Random(line_breaks)
    fragments = ["é ", "É  ", "İb\t", "😀 ", "\n", "\n", " \n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(100)]
    texts += texts[:20]
    config = UnitConfig(line_breaks, 2, None, min_documents)
    result = collect_sorted_rows(
        remove_repeated_units(create_corpus_df(spark, texts).repartition(5), config)
    )
    assert [split_words(row["text"]) for row in result] == keep_first_occurrences(
        texts, separator, 2, min_documents
    )
    for text, row in zip(texts, result):
        assert_removed_spans_consistent(text, row)


def test_removing_a_line_does_not_merge_adjacent_lines(spark):
    line = generate_text("line", 30)
    texts = [
        line,
        f"above\n{line}\nbelow",
        f"{line}\nbelow",
        f"above\n{line.upper()}\n",
        f"above\n{line}\n\nbelow",
    ]
    expected = [line, "above\nbelow", "below", "above", "above\n\nbelow"]
    assert (
        values(remove_repeated_units(create_corpus_df(spark, texts)), "text")
        == expected
    )


def test_short_line_is_removed_on_second_occurrence(spark):
    lines = [generate_text(("notice", n_words), n_words) for n_words in (3, 9, 12, 24)]
    texts = [
        "\n".join(lines),
        *(f"above{n}\n{line}\nbelow{n}" for n, line in enumerate(lines)),
    ]
    expected = [texts[0], *(f"above{n}\nbelow{n}" for n in range(len(lines)))]
    assert (
        values(remove_repeated_units(create_corpus_df(spark, texts)), "text")
        == expected
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_two_word_line_is_deduplicated_when_in_ten_documents(spark, partitions):
    common = [(n, f"own{n}\nread more") for n in range(10)]
    rare = [
        (n, f"thank you\nown{n}\nthank you") for n in range(10, 19) for _ in range(2)
    ]
    result = values(
        remove_repeated_units(
            create_corpus_df(spark, common + rare).repartition(partitions)
        ),
        "text",
    )
    assert result == [
        common[0][1],
        *(f"own{n}" for n in range(1, 10)),
        *(text for _, text in rare),
    ]


def test_fifty_word_duplicate_is_detected_at_any_offset(spark):
    passages = [generate_text(seed, 50) for seed in range(60)]
    originals = [
        f"{generate_text(('a', n), n)} {passage} {generate_text(('b', n), 40)}"
        for n, passage in enumerate(passages)
    ]
    duplicates = [
        f"{generate_text(('c', n), 70 - n)} {passage.replace(' ', chr(10), 2)} end"
        for n, passage in enumerate(passages)
    ]
    removed_counts = values(
        remove_repeated_units(create_corpus_df(spark, originals + duplicates)),
        "n_removed_words",
    )
    assert not any(removed_counts[:60]) and min(removed_counts[60:]) >= 40


def test_duplicate_document_with_short_lines_is_emptied(spark):
    texts = [
        "\n".join(generate_text((n_lines, i), 5) for i in range(n_lines))
        for n_lines in range(5, 30)
    ]
    assert values(
        remove_repeated_units(create_corpus_df(spark, texts + texts)), "text"
    ) == texts + [""] * len(texts)


def test_shared_prefix_and_suffix_are_removed_up_to_text_boundaries(spark):
    shared = [
        (generate_text(("opening", n), 60), generate_text(("ending", n), 60))
        for n in range(20)
    ]
    texts = [
        f"{prefix} {generate_text((variant, prefix), 30)} {suffix}"
        for variant in "ab"
        for prefix, suffix in shared
    ]
    for text, row in zip(
        texts[20:],
        collect_sorted_rows(remove_repeated_units(create_corpus_df(spark, texts)))[20:],
    ):
        prefix_span, suffix_span = row["removed_spans"]
        assert (prefix_span["start"], suffix_span["end"]) == (0, len(text))


def test_edge_case_rows(spark):
    line = generate_text("line", 30)
    long_text = generate_text("long", 200_000)
    rows = [(1, None), (2, ""), (3, line), (3, line), (4, long_text), (5, long_text)]
    rows += [(6, "ok"), (7, "ok"), (None, f"own\n{line}")]
    result = assert_columns_preserved(
        remove_repeated_units(
            with_conflicting_columns(create_corpus_df(spark, rows)).coalesce(1)
        )
    )
    assert [row["text"] for row in result] == [
        None,
        "",
        line,
        line,
        long_text,
        "",
        "ok",
        "ok",
        "own",
    ]
    assert result[0]["removed_spans"] == [] and result[5]["n_removed_words"] == 200_000


def test_deduplicates_line_across_different_texts_with_same_id(spark):
    line = generate_text("line", 30)
    result = remove_repeated_units(
        create_corpus_df(spark, [(1, f"x\n{line}"), (1, f"{line}\ny")])
    )
    assert sorted(values(result, "n_removed_words")) == [0, 30]


def test_null_and_blank_texts_are_unchanged(spark):
    assert values(
        remove_repeated_units(create_corpus_df(spark, [None, "", " \n"])), "text"
    ) == [None, "", " \n"]


def test_empty_input(spark):
    assert remove_repeated_units(create_corpus_df(spark, [])).collect() == []


def test_query_modifies_only_documents_with_duplicate_lines_or_passages(
    spark, delivered_dir
):
    texts = values(queries.load_table(spark, delivered_dir, "documents"), "text")
    seen_by_length = {25: set(), 50: set()}
    line_deduped = keep_first_occurrences(texts, "\n", 3, 10)
    for text, expected_words, row in zip(
        texts,
        line_deduped,
        collect_sorted_rows(queries.substring_dedup(spark, delivered_dir)),
        strict=True,
    ):
        words, has_duplicate = split_words(text.lower()), {}
        for length, seen_hashes in seen_by_length.items():
            ngram_hashes = [
                hash(tuple(words[i : i + length]))
                for i in range(len(words) - length + 1)
            ]
            has_duplicate[length] = len(set(ngram_hashes) - seen_hashes) < len(
                ngram_hashes
            )
            seen_hashes.update(ngram_hashes)
        assert row["n_removed_words"] >= max(
            has_duplicate[50], len(words) - len(expected_words)
        )
        assert has_duplicate[25] or split_words(row["text"]) == expected_words
        assert_removed_spans_consistent(text, row)
