from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    assert_columns_preserved,
    generate_text,
    collect_sorted_rows,
    values,
    with_conflicting_columns,
)
from tests.support import create_df
from tickerloom.llm.tokenization import decode_ids, load_default_model

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
SHARED_LINES = "\n".join(generate_text(("shared", line), 8) for line in range(3))


def create_documents_df(spark, rows):
    return create_df(spark, rows, DOCUMENTS_SCHEMA).withColumn(
        "n_chars", F.length("text").cast("long")
    )


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    """Directory with 40 clean documents followed by known duplicates and synthetic low-quality text.

    The duplicates are a document that shares lines with the first, an exact duplicate and a near-duplicate.
    """
    texts = [
        "\n".join(generate_text((doc_id, line), 150) for line in range(2))
        for doc_id in range(40)
    ]
    texts[0] += f"\n{SHARED_LINES}"
    texts += [
        f"{SHARED_LINES}\n{generate_text('own', 300)}",
        texts[0],
        texts[1].replace("\n", " w1\n") + " w1",
    ]
    texts += [generate_text(("junk", i), 300).replace(" ", "### ") for i in range(5)]
    data_dir = tmp_path_factory.mktemp("planted")
    rows = [
        (doc_id, text, "en", "a" if doc_id % 4 == 0 else "b")
        for doc_id, text in enumerate(texts)
    ]
    create_documents_df(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    labels_df = create_df(
        spark, [(doc_id, 1) for doc_id in range(0, 40, 2)], "doc_id long, quality int"
    )
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, planted_dir):
    result = collect_sorted_rows(
        decode_ids(corpus_pipeline.run(spark, planted_dir), load_default_model(spark))
    )
    id_counts = Counter(row["doc_id"] for row in result)
    assert set(id_counts) == set(range(41)) and {
        id_counts[doc_id] for doc_id in range(0, 41, 4)
    } == {2}
    assert id_counts.total() == pytest.approx(1.5 * 41, abs=1)
    assert result[-1]["text"] == generate_text("own", 300)
    assert all(
        row["n_chars"] == len(row["text"]) and row["round_trip"] for row in result
    )


def test_line_dedup_removes_shared_paragraph_from_near_duplicate(spark, planted_dir):
    shared = generate_text((1, 0), 150)
    edited = generate_text((1, 1), 150)
    texts = [f"{shared}\n{edited}", f"{shared}\n{edited} w1", f"{shared}\n{edited}"]
    docs_df = create_documents_df(
        spark, [(doc_id, text, "en", "a") for doc_id, text in enumerate(texts)]
    )
    assert values(
        corpus_pipeline.delete_repeated_lines(spark, docs_df, planted_dir), "text"
    ) == [texts[0], f"{edited} w1"]


@pytest.mark.parametrize(
    "name, remaining",
    [
        ("quality_classifier", [5, 5, 7, None]),
        ("line_dedup", [1, 3, 5, 5, 7]),
        ("jaccard_join", [1, 3, 5, 7]),
        ("source_mix", [5, 5, 5, 5, 7, None, None]),
        ("piece_encoding", [1, 3, 5, 5, 7, None]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, planted_dir, name, remaining):
    rows = [
        (1, None, None, None),
        (3, "", "en", "a"),
        *[(5, SHARED_LINES, None, "a")] * 2,
    ]
    rows += [
        (7, generate_text("long", 50_000), "en", "b"),
        (None, SHARED_LINES, "en", None),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, planted_dir)
    assert [row["doc_id"] for row in assert_columns_preserved(result_df)] == remaining
    assert name == "piece_encoding" or result_df.dtypes == docs_df.dtypes


def test_handles_empty_input(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, [], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert values(corpus_pipeline.run(spark, str(tmp_path)), "token_ids") == []
