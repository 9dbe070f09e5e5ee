"""Score text toxicity from abusive clauses, using an insult lexicon and a calibration learned from labels."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.batches import make_text_udf
from tickerloom.llm.clause_grammar import (
    INSULT,
    VIOLENCE,
    Lexicon,
    build_clause_grammar,
    tokens,
)
from tickerloom.llm.documents import (
    MAX_EXAMPLES,
    sample_labelled_texts,
    with_struct_fields,
)
from tickerloom.runtime.scratch import materialize

_STEM_LENGTHS = (4, 5, 6)
# To be learned as an insult, a term needs this precision and must cover this many toxic texts not already covered.
_MIN_PRECISION, _MIN_EXPLAINED = 0.8, 3
# Pseudo-observations as (evidence, label, count). They anchor the fit when labels are scarce and keep the slope finite.
_PRIOR_EXAMPLES = [(0.0, 0, 9.8), (0.0, 1, 0.2), (1.0, 0, 2.0), (1.0, 1, 8.0)]
_NEWTON_STEPS = 50
_TOKEN_CACHE_SIZE = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    """Insults that extend the built-in lexicon (``*`` matches any suffix) and logistic calibration coefficients."""

    insults: tuple[str, ...] = ()
    intercept: float = -3.9
    slope: float = 7.6


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a model on at most ``max_examples`` documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Null labels are skipped, and duplicate texts count once. With no examples, only the built-in lexicon is used.
    """
    examples = materialize(
        sample_labelled_texts(docs, labels, "toxic", max_examples).distinct(),
        "examples",
    )
    model = ToxicityModel(_learn_insults(examples))
    evidence = _score_clauses(model)["evidence"].alias("evidence")
    observations = (
        examples.select(evidence, F.col("toxic").cast("int"))
        .groupBy("evidence", "toxic")
        .count()
        .collect()
    )
    intercept, slope = _fit_calibration(
        np.array([*_PRIOR_EXAMPLES, *sorted(observations)], float)
    )
    return replace(model, intercept=float(intercept), slope=float(slope))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add ``n_clauses`` (clauses matching the grammar), ``evidence`` (their total weight) and a ``score`` from 0 to 1.

    Null and empty texts have zero evidence and get the same baseline score as any text without a match. Long texts are
    not truncated. Scores depend only on the text, so identical texts score the same regardless of id. Empty input
    produces empty output, and other columns pass through.
    """
    log_odds = model.intercept + model.slope * F.log1p("evidence")
    return with_struct_fields(docs, _score_clauses(model)).withColumn(
        "score", 1 / (1 + F.exp(-log_odds))
    )


def _score_clauses(model: ToxicityModel) -> Column:
    grammar = build_clause_grammar()
    lexicon = Lexicon(model.insults)

    def score_text(text: str | None) -> tuple[int, float]:
        if len(lexicon) > _TOKEN_CACHE_SIZE:
            lexicon.clear()
        symbols = bytes(map(lexicon.__getitem__, tokens(text)))
        weights = (
            grammar.clause_weights(symbols)
            if INSULT in symbols or VIOLENCE in symbols
            else []
        )
        return len(weights), sum(weights)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(score_text, texts.to_pylist()),
            pa.struct({"n_clauses": pa.int64(), "evidence": pa.float64()}),
        )

    return make_text_udf(score_batch, "n_clauses long, evidence double")("text")


def _learn_insults(examples: DataFrame) -> tuple[str, ...]:
    """Select words and stems by greedy set cover, each time taking the term that covers the most remaining toxic texts.

    Any rare word in a toxic text and its near-duplicates looks toxic. Greedy selection prefers the actual insult,
    which also occurs in other texts.
    """
    is_toxic = F.col("toxic").cast("boolean")
    text_terms = examples.select(
        F.when(is_toxic, F.xxhash64("text")).alias("toxic_text"),
        F.explode(_terms()).alias("term"),
    )
    term_counts = text_terms.groupBy("term").agg(
        F.count("toxic_text").alias("toxic"), F.count("*").alias("texts")
    )
    candidates = term_counts.filter(
        (F.col("toxic") >= _MIN_EXPLAINED)
        & (F.col("toxic") >= _MIN_PRECISION * F.col("texts"))
    )
    by_term = (
        text_terms.dropna()
        .join(materialize(candidates, "terms"), "term")
        .groupBy("term", "texts")
    )
    postings = by_term.agg(F.collect_list("toxic_text")).collect()

    uncovered = {term: set(toxic_texts) for term, _, toxic_texts in postings}
    false_positives = {
        term: n_texts - len(toxic_texts) for term, n_texts, toxic_texts in postings
    }
    # Break ties in favour of the safer term: the more frequent one, then the more specific one.
    tie_breakers = {
        term: (len(texts), not term.endswith("*"), len(term), term)
        for term, texts in uncovered.items()
    }
    insults = []
    while uncovered := {
        t: texts
        for t, texts in uncovered.items()
        if len(texts) - false_positives[t] >= _MIN_EXPLAINED
    }:
        insults.append(
            max(
                uncovered,
                key=lambda term: (
                    len(uncovered[term]) - false_positives[term],
                    tie_breakers[term],
                ),
            )
        )
        covered = uncovered.pop(insults[-1])
        uncovered = {term: texts - covered for term, texts in uncovered.items()}
    return tuple(sorted(insults))


def _terms() -> Column:
    """Return a column of each text's distinct words and their stems."""

    def extract_terms(text: str | None) -> list[str]:
        words = {token for token in tokens(text) if len(token) > 1}
        return [
            *words,
            *{
                f"{word[:length]}*"
                for length in _STEM_LENGTHS
                for word in words
                if len(word) >= length
            },
        ]

    def extract_batch_terms(texts: pa.Array) -> pa.Array:
        return pa.array(map(extract_terms, texts.to_pylist()), pa.list_(pa.string()))

    return make_text_udf(extract_batch_terms, "array<string>")("text")


def _fit_calibration(observations: np.ndarray) -> np.ndarray:
    """Fit a logistic regression on ``log1p(evidence)`` by Newton's method, given (evidence, label, count) rows."""
    evidence, label, count = observations.T
    features = np.column_stack((np.ones(len(observations)), np.log1p(evidence)))
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probability = (1 + np.tanh(features @ coefficients / 2)) / 2
        hessian = (features.T * (count * probability * (1 - probability))) @ features
        coefficients += np.linalg.solve(
            hessian + np.eye(2) / 100, features.T @ (count * (label - probability))
        )
    return coefficients
