"""Tests for toxicity scoring and training. The abusive sentences are synthetic test data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_columns_preserved,
    create_corpus_df,
    generate_text,
    values,
    with_conflicting_columns,
)
from tests.support import create_df
from tickerloom.llm import queries
from tickerloom.llm.clause_grammar import Lexicon, build_clause_grammar, tokens
from tickerloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

GRAMMAR = build_clause_grammar()
ABUSIVE = [
    "You are an idiot.",
    "What a moron",
    "I'm going to kill you!",
    "That is not funny, you idiot.",
    "You're not a jerk but a cretin",
    "She said hello. You are stupid.",
    'He wrote "good luck" to you idiots',
    "I said you are an idiot",
    "I've told you I will kill you",
    'It is a 12" pipe and you are a moron',
]
HARMLESS = [
    "You are kind.",
    "You are not an idiot.",
    "You aren’t stupid",
    "I will never hurt you.",
    "I will kill the process.",
    "The drought will end. Frost can kill them.",
    "He said that you are an idiot.",
    "The note read “Go away. You are a moron.”",
    "I was told you are an idiot.",
    "They claimed he was going to shoot her",
]


def weights(text: str) -> list[float]:
    lexicon = Lexicon()
    return GRAMMAR.clause_weights(lexicon[token] for token in tokens(text))


def test_clause_weight_depends_on_insult_context():
    texts_by_severity = [
        "you are not an idiot",
        "an idiot",
        "a stupid idiot",
        "you are an idiot",
        "I will hurt you, idiot",
    ]
    actual = [weight for text in texts_by_severity for weight in weights(text)]
    assert actual == sorted(set(actual)) and len(actual) == len(texts_by_severity)


def test_target_and_negation_are_scoped_to_their_clause():
    assert weights("Thank you. Idiot! Not\nidiot") == [1.0, 1.0]


def test_negated_reported_and_benign_uses_are_not_toxic(spark):
    scores = values(
        score_toxicity(create_corpus_df(spark, ABUSIVE + HARMLESS)), "score"
    )
    assert [
        text for text, score in zip(ABUSIVE + HARMLESS, scores) if score >= 0.5
    ] == ABUSIVE


def test_training_learns_stem_and_ignores_rare_words_in_near_duplicates(spark):
    toxic_texts = [
        f"{generate_text(i, 30)} grobnak{suffix}" for i, suffix in enumerate("aeiouy")
    ]
    toxic_texts += [f"zebra quartz grobnaks {i}" for i in range(4)]
    texts = toxic_texts + [f"{generate_text(i, 30)} grobian" for i in range(50)]
    labels = [
        (doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))
    ] + [(0, None), (None, 1)]
    model = train_toxicity(
        create_corpus_df(spark, texts),
        create_df(spark, labels, "doc_id long, toxic int"),
    )
    assert model.insults == ("grobna*",)
    scores = values(
        score_toxicity(
            create_corpus_df(spark, ["Grobnakish!", "a zebra", "not grobnakish"]), model
        ),
        "score",
    )
    assert [score >= 0.5 for score in scores] == [True, False, False]


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "you idiot"),
        (3, "you idiot"),
        (4, "fine. " * 200_000 + "you idiot"),
        (None, "ok"),
    ]
    result = assert_columns_preserved(
        score_toxicity(with_conflicting_columns(create_corpus_df(spark, rows))), "score"
    )
    low, high = result[0]["score"], result[2]["score"]
    assert 0 < low < 0.5 < high < 1 and [row["score"] for row in result] == [
        low,
        low,
        high,
        high,
        high,
        low,
    ]


def test_empty_input_returns_default_model_and_no_rows(spark):
    model = train_toxicity(
        create_corpus_df(spark, []), create_df(spark, [], "doc_id long, toxic int")
    )
    assert (model.intercept, model.slope) == pytest.approx(
        (ToxicityModel.intercept, ToxicityModel.slope), abs=0.1
    )
    assert (
        model.insults == ()
        and score_toxicity(create_corpus_df(spark, []), model).collect() == []
    )


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, delivered_dir, tmp_path
):
    scored = queries.toxicity(spark, delivered_dir)
    labels = queries.load_table(spark, delivered_dir, "labels")
    labelled = scored.join(labels, "doc_id")
    assert (
        np.mean(
            [
                row.predicted == row.toxic
                for row in labelled.filter("held_out").collect()
            ]
        )
        > 0.95
    )

    flipped_labels = labelled.select(
        "doc_id", F.abs(F.col("toxic") - F.col("held_out").cast("int")).alias("toxic")
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    queries.load_table(spark, delivered_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert values(queries.toxicity(spark, str(tmp_path)), "score") == values(
        scored, "score"
    )
