"""Rule-based sentiment scoring for a headline corpus: score each token in context and sum per headline.

The rules and constants come from Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment
Analysis of Social Media Text", ICWSM 2014.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.arrays import let
from tickerloom.functions.text import has_lower_case, lowercase_words, extract_words
from tickerloom.runtime.sizing import (
    broadcast_if_small,
    literal_lookup_if_small,
    repartition_if_small,
)
from tickerloom.sources.word_lists import WordTables

# Published VADER constants that adjust valence for capitalization, modifiers, negation, contrast and punctuation.
CAPITALS_EMPHASIS = 0.733
MODIFIER_STEP = 0.293
MODIFIER_WEIGHT_BY_DISTANCE = {1: 1.0, 2: 0.95, 3: 0.9}
NEGATION_FACTOR = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION_EMPHASIS, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_EMPHASIS = 0.18
MANY_QUESTIONS_EMPHASIS = 0.96
NORMALIZATION = 15
SCORE_DECIMALS = 4

# A sum below this magnitude means the valences cancel out, so punctuation emphasis must not give it a polarity.
_NEUTRAL_THRESHOLD = 1e-9


def score_headlines(
    headlines: DataFrame, tables: WordTables, keep: Sequence[str] = ("news_date",)
) -> DataFrame:
    """Return ``headline_id``, the ``keep`` columns and a sentiment ``score`` from -1 to 1 for each headline.

    Word tables of typical size are inlined in the query plan as literals, so titles are scored row by row without a
    shuffle. Larger tables are joined to the exploded tokens, which gives the same result.
    """
    title = F.col("title")
    tokenized = repartition_if_small(headlines, "headline_id").withColumn(
        "written", extract_words(title)
    )
    annotated = tokenized.withColumn("tokens", lowercase_words("written")).select(
        "headline_id",
        *keep,
        "written",
        "tokens",
        punctuation_emphasis(title).alias("emphasis"),
        has_lower_case(title).alias("mixed_case"),
        (F.array_position("tokens", "but") - 1).alias("but_at"),
    )
    valence_of = literal_lookup_if_small(tables.rated_words(), "token", "valence")
    kind_of = literal_lookup_if_small(tables.modifiers, "token", "kind")
    if not (valence_of and kind_of):
        return _score_with_joins(annotated, tables, keep)
    total = let(
        F.struct("tokens", "written", "mixed_case", "but_at"),
        lambda row: _sum_valences(row, valence_of, kind_of),
    )
    return annotated.select(
        "headline_id", *keep, let(total, final_score).alias("score")
    )


def _sum_valences(
    context: Column,
    valence_of: Callable[[Column], Column],
    kind_of: Callable[[Column], Column],
) -> Column:
    tokens = context["tokens"]

    def add_contribution(acc: Column, word: Column) -> Column:
        pos, valence = word["at"], word["valence"]
        modifiers = F.array(
            *(
                kind_of(F.get(tokens, pos - offset))
                for offset in MODIFIER_WEIGHT_BY_DISTANCE
            )
        )
        return acc + let(
            modifiers,
            lambda kinds: _word_contribution(
                context, pos, context["written"][pos], valence, kinds
            ),
        )

    words = F.transform(
        tokens,
        lambda token, pos: F.struct(
            pos.alias("at"), valence_of(token).alias("valence")
        ),
    )
    return F.aggregate(
        F.filter(words, lambda word: word["valence"].isNotNull()),
        F.lit(0.0),
        add_contribution,
    )


def _score_with_joins(
    annotated: DataFrame, tables: WordTables, keep: Sequence[str]
) -> DataFrame:
    pos = F.col("at")
    words = annotated.select("*", F.posexplode_outer("tokens").alias("at", "token"))
    words = words.withColumns(
        {
            f"before_{lag}": F.get("tokens", pos - lag)
            for lag in MODIFIER_WEIGHT_BY_DISTANCE
        }
    )
    words = words.withColumn("written", F.get("written", pos))
    rated_words = words.join(
        broadcast_if_small(tables.rated_words()), "token", "left"
    ).filter(is_rated_or_first())
    for lag in MODIFIER_WEIGHT_BY_DISTANCE:
        rated_words = rated_words.join(
            tables.modifier_lookup(f"before_{lag}", f"kind_{lag}"),
            f"before_{lag}",
            "left",
        )
    kinds = F.array(*(f"kind_{lag}" for lag in MODIFIER_WEIGHT_BY_DISTANCE))
    contribution = _word_contribution(
        F.struct("mixed_case", "but_at"), pos, F.col("written"), F.col("valence"), kinds
    )
    return aggregate_headline_scores(rated_words, contribution, keep)


def _word_contribution(
    context: Column,
    pos: Column,
    raw_word: Column,
    valence: Column,
    kinds_before: Column,
) -> Column:
    """Return a word's adjusted valence. ``kinds_before`` holds the preceding words' modifier kinds, nearest first."""
    boost = F.when(
        context["mixed_case"] & ~has_lower_case(raw_word), CAPITALS_EMPHASIS
    ).otherwise(0.0)
    factor = contrast_weight(pos, context["but_at"])
    for distance, weight in MODIFIER_WEIGHT_BY_DISTANCE.items():
        boost += modifier_direction(kinds_before[distance - 1]) * (
            MODIFIER_STEP * weight
        )
        factor *= F.when(
            kinds_before[distance - 1] == "negator", NEGATION_FACTOR
        ).otherwise(1.0)
    return (valence + F.signum(valence) * boost) * factor


def is_rated_or_first() -> Column:
    """Match words with a valence, plus each headline's first word so that neutral headlines are not dropped."""
    return F.isnotnull("valence") | (F.coalesce("at", F.lit(0)) == 0)


def modifier_direction(kind: Column) -> Column:
    """Return 1 for a booster, -1 for a dampener and 0 otherwise."""
    return F.when(kind == "booster", 1.0).when(kind == "dampener", -1.0).otherwise(0.0)


def contrast_weight(pos: Column, but_pos: Column) -> Column:
    """Weight words after the first "but" higher than those before it. ``but_pos`` is negative if there is no "but"."""
    return (
        F.when(pos < but_pos, BEFORE_BUT)
        .when((but_pos >= 0) & (pos > but_pos), AFTER_BUT)
        .otherwise(1.0)
    )


def punctuation_emphasis(title: Column) -> Column:
    """Return the amount that exclamation and question marks add to the magnitude of a headline's valence sum."""

    def count_char(char: str) -> Column:
        return F.octet_length(title) - F.octet_length(F.replace(title, F.lit(char)))

    questions = count_char("?")
    question_emphasis = (
        F.when(questions > 3, MANY_QUESTIONS_EMPHASIS)
        .when(questions > 1, questions * QUESTION_EMPHASIS)
        .otherwise(0.0)
    )
    return (
        F.least(count_char("!"), F.lit(MAX_EXCLAMATIONS)) * EXCLAMATION_EMPHASIS
        + question_emphasis
    )


def aggregate_headline_scores(
    rated_words: DataFrame, contribution: Column, keep: Sequence[str]
) -> DataFrame:
    """Sum each word's ``contribution`` per headline and convert the total to a score."""
    totals = rated_words.groupBy("headline_id", *keep, "emphasis").agg(
        F.sum(contribution).alias("tone")
    )
    return totals.select(
        "headline_id", *keep, final_score(F.col("tone")).alias("score")
    )


def final_score(tone: Column) -> Column:
    """Apply a headline's ``emphasis`` to its valence sum, ``tone``, and normalize the result to (-1, 1)."""
    adjusted = tone + F.signum(tone) * F.col("emphasis")
    score = F.round(
        adjusted / F.sqrt(adjusted * adjusted + NORMALIZATION), SCORE_DECIMALS
    )
    return F.when(F.abs(tone) >= _NEUTRAL_THRESHOLD, score).otherwise(0.0)
