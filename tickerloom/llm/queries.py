"""Queries that apply the corpus operators to full tables in a data directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.documents import sample_trusted_texts
from tickerloom.llm.hamming_search import find_nearest_codes, binarize_vector
from tickerloom.llm.html_extraction import (
    extract_main_text,
    train_extractor,
    build_training_pages,
)
from tickerloom.llm.importance import importance_resample
from tickerloom.llm.jaccard_join import find_similarity_groups
from tickerloom.llm.line_dedup import remove_repeated_runs
from tickerloom.llm.mixing import plan_mix
from tickerloom.llm.quality_rules import apply_quality_rules
from tickerloom.llm.substring_dedup import remove_repeated_units
from tickerloom.llm.tokenization import load_default_model, encode_texts
from tickerloom.llm.toxicity import score_toxicity, train_toxicity
from tickerloom.sources.inputs import input_path


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(input_path(data_dir, name))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove content seen earlier in the corpus: runs of three lines or over 50 words, and fully duplicated texts."""
    deduplicated_df = remove_repeated_runs(load_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id",
        "text",
        F.size("removed_lines").alias("n_removed_lines"),
        "removed_lines",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = load_table(spark, data_dir, "pages")
    return extract_main_text(
        pages, train_extractor(build_training_pages(pages))
    ).select("page_id", "url", "text", "n_chars")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is toxic. A fifth are ``held_out`` from training for evaluation."""
    docs = load_table(spark, data_dir, "documents")
    labels = load_table(spark, data_dir, "labels")
    scored_df = score_toxicity(
        docs, train_toxicity(docs, labels.filter(~_is_held_out()))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "n_clauses"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    grouped_df = find_similarity_groups(
        load_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )
    return grouped_df.select("doc_id", "n_shingles", "component_id", "n_links")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and set ``kept`` based on length, repetition and similarity to documents labelled good."""
    docs = load_table(spark, data_dir, "documents")
    scored_df = apply_quality_rules(
        docs, sample_trusted_texts(docs, load_table(spark, data_dir, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "log_ratio")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words to sample per document, with source weights cycling 3, 1, 2 and a budget of 1.5 times the corpus."""
    plan_df = plan_mix(load_table(spark, data_dir, "documents"))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages seen earlier in the corpus from each document, and report the removed spans."""
    deduplicated_df = remove_repeated_units(load_table(spark, data_dir, "documents"))
    return deduplicated_df.select("doc_id", "text", "n_removed_words", "removed_spans")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents ``kept`` by importance resampling, using those labelled good as the target distribution."""
    docs = load_table(spark, data_dir, "documents")
    resampled_df = importance_resample(
        docs, sample_trusted_texts(docs, load_table(spark, data_dir, "labels"))
    )
    return resampled_df.select("doc_id", "kept", "log_weight", "n_grams", "draw")


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, and report whether they decode to the original text."""
    encoded_df = encode_texts(
        load_table(spark, data_dir, "documents"), load_default_model(spark)
    )
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "round_trip")


def hamming_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every twentieth embedding, by Hamming distance between sign bits."""
    codes = load_table(spark, data_dir, "embeddings").select(
        "vec_id", binarize_vector("embedding").alias("code")
    )
    return find_nearest_codes(codes, codes.filter(F.col("vec_id") % 20 == 0))


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
