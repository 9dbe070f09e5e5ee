"""Convert raw documents to training tokens: filter, deduplicate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the data
directory. Every stage but the last preserves the input columns, regardless of name. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.documents import WORD_PATTERN, sample_trusted_texts
from tickerloom.llm.importance import importance_resample
from tickerloom.llm.jaccard_join import drop_near_duplicates
from tickerloom.llm.line_dedup import remove_repeated_runs
from tickerloom.llm.mixing import mix_sources
from tickerloom.llm.queries import load_table
from tickerloom.llm.tokenization import load_default_model, encode_texts
from tickerloom.runtime.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or empty text.

    Duplicate rows are either all kept or all dropped.
    """
    trusted_df = sample_trusted_texts(docs, load_table(spark, sf_dir, "labels"))
    scored_df = importance_resample(
        docs.select("doc_id", "text", F.struct("*").alias("row")), trusted_df
    )
    return scored_df.filter("kept").select("row.*")


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents that lose all their words are dropped; those that were already null or empty are kept.
    Duplicate rows count as one document and are all kept.
    """
    metadata_col = F.struct("*").withField("text", F.lit(None).cast("string"))
    deduped_df = remove_repeated_runs(
        docs.select("doc_id", "text", metadata_col.alias("row"))
    )
    filtered_df = deduped_df.filter(
        (F.size("removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    row_col = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row_col = row_col.withField("n_chars", F.length("text").cast("long"))
    return filtered_df.select(row_col.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates and duplicate rows, keeping the lowest ID in each group.

    Null and empty texts are not treated as duplicates.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source meets its target weight.

    Each row appears at most twice and keeps its original ID. Texts with no words are dropped.
    """
    return mix_sources(docs)


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with SentencePiece token IDs. Null text yields null; empty text yields an empty array."""
    return encode_texts(docs, load_default_model(spark)).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("source_mix", mix_to_weights),
    ("piece_encoding", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
