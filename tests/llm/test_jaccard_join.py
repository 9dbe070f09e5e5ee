import random
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_columns_preserved,
    create_corpus_df,
    generate_text,
    collect_sorted_rows,
    split_words,
    values,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tickerloom.llm import jaccard_join, queries
from tickerloom.llm.jaccard_join import drop_near_duplicates, find_similarity_groups
from tickerloom.llm.prefix_filter import count_shared_shingles, min_overlap_fraction
from tickerloom.llm.shingles import build_ordered_shingle_sets
from tickerloom.llm.statements import SIMILARITY_GROUPS_SQL
from tickerloom.sources.inputs import input_path


def brute_force(
    texts: list[str], width: int, threshold_percent: int
) -> list[tuple[int, int, int]]:
    shingle_sets = []
    for text in texts:
        words = split_words(
            text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
        )
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, min(len(words), 1)))
            }
        )
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and 100 * len(a & b) >= threshold_percent * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    component_ids, previous_ids = list(range(len(shingle_sets))), None
    while component_ids != previous_ids:
        component_ids, previous_ids = [
            min(component_ids[j] for j in (i, *neighbors))
            for i, neighbors in enumerate(adjacency)
        ], component_ids
    return [
        (len(shingles), component_id, len(neighbors))
        for shingles, component_id, neighbors in zip(
            shingle_sets, component_ids, adjacency
        )
    ]


def extract_group_results(rows: list[dict]) -> list[tuple[int, int, int]]:
    return [(row["n_shingles"], row["component_id"], row["n_links"]) for row in rows]


def generate_near_duplicates(seed: int, count: int) -> list[str]:
    """Generate texts by applying small random edits to earlier ones, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text((seed, length), length, 40)
        for length in (1, 2, 4, 12, 30, 60, 60, 150)
    ]
    while len(texts) < count:
        words = rng.choice(texts).split()
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(2)] = rng.choices(
                ["w1", "W2", "É", "é"], k=rng.randrange(2)
            )
        texts.append(rng.choice([" ", " ", "\n"]).join(words))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, percent, block_size", [(3, 90, 1024), (5, 80, 8), (1, 50, 40)]
)
def test_join_matches_brute_force(spark, width, percent, block_size):
    texts = generate_near_duplicates(width, 400)
    result_df = find_similarity_groups(
        create_corpus_df(spark, texts), width, percent / 100, block_size
    )
    assert extract_group_results(collect_sorted_rows(result_df)) == brute_force(
        texts, width, percent
    )


def test_overlap_counts_are_exact_for_rare_and_frequent_shingles():
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((n_sets, 900)) < np.geomspace(0.002, 0.9, 900)
        for n_sets in (150, 120)
    )
    assert (
        count_shared_shingles(np.nonzero(left), np.nonzero(right), (150, 120))
        == left.astype(int) @ right.T
    ).all()


def test_sets_with_many_false_positive_candidates_require_more_matches(spark):
    rng, threshold = random.Random(0), Fraction(4, 5)
    texts = [" ".join(map(str, rng.sample(range(2000), 300))) for _ in range(60)] + [
        "a b c",
        "c b a",
    ]
    shingle_sets_df = build_ordered_shingle_sets(
        create_corpus_df(spark, texts).select(
            F.unhex(F.md5("text")).alias("digest"), "text"
        ),
        0,
        1,
        threshold,
    )
    prefix_dfs = [
        jaccard_join.explode_prefixes(shingle_sets_df, fraction)
        for fraction in (threshold, min_overlap_fraction(threshold))
    ]
    plans = jaccard_join.plan_probes(*prefix_dfs, threshold).collect()
    assert {plan.matches for plan in plans if plan["size"] == 3} == {1}
    assert min(plan.matches for plan in plans if plan["size"] == 300) > 1


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 100_000)
    ten_shingle_text = " ".join("abcdefghijkl")
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "x y"),
        (4, "x y"),
        (5, "X\ty"),
        (6, long_text),
        (7, f"{long_text} more"),
    ]
    rows += [
        (8, ten_shingle_text),
        (9, ten_shingle_text[:-2]),
        (None, ten_shingle_text),
    ]
    docs_df = with_conflicting_columns(create_corpus_df(spark, rows))
    result = extract_group_results(
        assert_columns_preserved(find_similarity_groups(docs_df, 3, 0.9))
    )
    assert result[:6] == [
        (0, 1, 0),
        (0, 2, 0),
        (0, 3, 0),
        (1, 4, 1),
        (1, 4, 1),
        (1, 4, 1),
    ]
    assert [row[1:] for row in result[6:]] == [(6, 1), (6, 1), (8, 2), (8, 2), (8, 2)]
    assert [
        row["doc_id"] for row in assert_columns_preserved(drop_near_duplicates(docs_df))
    ] == [1, 2, 3, 4, 6, 8]


def test_texts_with_duplicate_or_null_ids_are_separate_documents(spark):
    result_df = find_similarity_groups(
        create_corpus_df(spark, [(1, "a"), (2, "a"), (2, "b"), (None, "c")])
    )
    assert sorted(values(result_df, "component_id"), key=str) == [1, 1, 2, None]


def test_handles_empty_input(spark):
    assert find_similarity_groups(create_corpus_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, delivered_dir):
    connection = duckdb.connect()
    connection.read_parquet(input_path(delivered_dir, "documents")).create_view(
        "documents"
    )
    assert_same_rows(
        queries.jaccard_join(spark, delivered_dir),
        connection.sql(SIMILARITY_GROUPS_SQL).to_arrow_table(),
    )
