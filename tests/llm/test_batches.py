import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import create_corpus_df, split_words, values
from tests.support import create_df
from tickerloom.llm.batches import hash_words, slice_by_bytes, hash_windows
from tickerloom.llm.documents import bounded_sample
from tickerloom.llm.large_groups import kth_largest

TEXTS = st.lists(st.none() | st.text("ab\x00é  \n\t\x0b", max_size=40), max_size=6)


def get_equivalence_classes(items: list) -> list[int]:
    return [items.index(item) for item in items]


@given(TEXTS)
def test_word_and_window_hashes_match_iff_inputs_match(texts):
    hashed_words = hash_words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [split_words(text) for text in texts]
    assert np.diff(hashed_words.bounds).tolist() == [len(words) for words in expected]
    assert get_equivalence_classes(
        hashed_words.hashes.tolist()
    ) == get_equivalence_classes([word for words in expected for word in words])
    windows = [
        words[start : start + 3] for words in expected for start in range(len(words))
    ]
    assert get_equivalence_classes(
        hash_windows(hashed_words, 3)[0].tolist()
    ) == get_equivalence_classes(windows)


@given(TEXTS)
def test_slices_cover_each_text_exactly_once(texts):
    assert [
        text
        for row_slice in slice_by_bytes(pa.array(texts, pa.string()), 16)
        for text in texts[row_slice]
    ] == texts


def test_kth_largest_is_exact_with_ties_and_outliers(spark):
    numbers = sorted(
        [
            -1e12,
            1e12,
            *[0.5] * 5,
            *np.random.default_rng(0).normal(0, 1e-3, 50).tolist(),
        ],
        reverse=True,
    )
    df = create_df(spark, [(number,) for number in [None, *numbers]], "x double")
    assert [kth_largest(df, "x", k) for k in (1, 4, 30, 99)] == [
        numbers[0],
        numbers[3],
        numbers[29],
        numbers[-1],
    ]
    assert kth_largest(df.limit(0), "x", 1) is None


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = create_corpus_df(spark, ["x"] * 500)
    sampled_ids = values(bounded_sample(docs_df, 20), "doc_id")
    assert len(sampled_ids) == 20 and sampled_ids == values(
        bounded_sample(docs_df.repartition(7), 20), "doc_id"
    )
