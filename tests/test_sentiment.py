"""Tests for headline scoring and the daily sentiment signal. All headlines are synthetic."""

import math

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.support import column, day, create_panel_df, run_reference_query, create_df
from tickerloom import schemas
from tickerloom.operators.headlines import clean_headlines
from tickerloom.operators.scoring import score_headlines
from tickerloom.operators.sentiment import (
    attach_sentiment,
    join_audit,
    smooth_sentiment,
)
from tickerloom.plans import news
from tickerloom.sources.word_lists import WordTables

LEXICON = {
    "strong": 2.0,
    "weak": -2.0,
    "kind": 2.4,
    "no": -1.2,
    "death": -2.9,
    "kiss": 1.8,
    "well": 1.1,
    "nan": math.nan,
}
PHRASES = {
    ":)": 0.9,
    ":D": 2.3,
    "A+": 1.4,
    "SOS": -1.6,
    "well done": 3.5,
    "gone south for good": -2.5,
}
PHRASES["done strong"] = 0.5
MODIFIERS = {
    "very": "booster",
    "slightly": "dampener",
    "not": "negator",
    "never": "negator",
    "without": "negator",
}

# Maps each title to its expected raw score, before normalization to (-1, 1).
COMMON_RULE_CASES = {
    "strong": 2,
    "(Strong).": 2,
    "not strong": 2 * -0.74,
    "not not strong": 2 * 0.74**2,
    "not one two three strong": 2,
    "very strong": 2.293,
    "very\tbig\nbig weak": -2 - 0.293 * 0.9,
    "slightly weak": -1.707,
    "look STRONG": 2.733,
    "LOOK STRONG": 2,
    "strong but weak": 1 - 3,
    "strong but weak but strong": 1 - 3 + 3,
    "strong!": 2.292,
    "weak!!!!!!": -2 - 4 * 0.292,
    "strong?": 2,
    "strong???": 2.54,
    "strong????": 2.96,
    "strong weak!!": 0,
    "nan flat!": 0,
    " ": 0,
    "?!": 0,
    "filler " * 6000 + "weak": -2,
}
BASIC_RULE_CASES = {
    ":)": 0,
    "SOS": 0,
    "well done": 1.1,
    "kind of strong": 4.4,
    "strong\u00a0weak strong": 2,
}
FULL_RULE_CASES = {
    "shares :)": 0.9,
    "shares :d": 2.3,
    "plan d, a day": 0,
    "RATED A+": 1.4,
    "sos": -1.6,
    "Well done, team": 3.5,
    "well done strong": 3.5 + 2,
    "not well done": 3.5 * -0.74,
    "gone south": 0,
    "has gone south for good.": -2.5,
    "the kiss of death": -1.5,
    "kind of strong": 1.707,
    "kind words": 2.4,
    "VERY strong": 2 + 0.293 + 0.733,
    "isn’t strong": 2 * -0.74,
    "“strong”\u00a0day": 2,
    "no strong": 2 * -0.74,
    "said no": -1.2,
    "least strong": 2 * -0.74,
    "at least strong": 2,
    "never so strong": 2.5,
    "without doubt strong": 2,
}


@pytest.mark.parametrize(("score", "own_rules"), [(score_headlines, BASIC_RULE_CASES)])
def test_scoring_rules(spark, score, own_rules):
    raw_scores = COMMON_RULE_CASES | own_rules
    lexicon = create_df(spark, list((LEXICON | PHRASES).items()), schemas.LEXICON)
    tables = WordTables(
        lexicon, create_df(spark, list(MODIFIERS.items()), schemas.MODIFIERS)
    )
    scored = score(
        create_df(spark, list(enumerate(raw_scores)), "headline_id long, title string"),
        tables,
        keep=(),
    )
    actual = dict(zip(raw_scores, column(scored, "score", "headline_id"), strict=True))
    assert actual == {
        title: round(total / math.sqrt(total**2 + 15), 4)
        for title, total in raw_scores.items()
    }


def test_full_rule_scores_correlate_with_basic_scores(spark, delivered_dir):
    full_scores = news.headline_scores_full_rules(
        spark, delivered_dir
    ).withColumnRenamed("score", "full")
    joined = (
        news.headline_scores(spark, delivered_dir)
        .join(full_scores, ["headline_id", "news_date"], "full")
        .toPandas()
    )
    assert joined.headline_id.is_unique and joined.notna().all(axis=None)
    assert joined.full.abs().max() <= 1
    assert 0.95 < joined.score.corr(joined.full) < 1


def test_full_rules_score_all_edge_case_headlines_consistently(spark, awkward_dir):
    headlines = run_reference_query(awkward_dir, "clean_headlines").to_pandas()
    scored = headlines.merge(
        news.headline_scores_full_rules(spark, awkward_dir).toPandas(), how="outer"
    )
    assert len(scored) == len(headlines) and scored.score.between(-1, 1).all()
    assert (scored.groupby("title").score.nunique() == 1).all()


@pytest.mark.parametrize(
    ("formats", "kept"), [((), [1, 2]), (["dd/MM/yyyy"], [1, 2, 4])]
)
def test_headline_date_range_is_inclusive(spark, formats, kept):
    texts = [
        "2021-01-01T23:59",
        "2021-01-02",
        "2021-03-01 23:30:00-05:00",
        "2021-03-02",
        "03/01/2021",
        "2021-02-30",
    ]
    archive = create_df(
        spark,
        [(i, text, "title", None, None) for i, text in enumerate(texts)],
        schemas.HEADLINES,
    )
    assert (
        column(
            clean_headlines(archive, day(1), day(59), formats),
            "headline_id",
            "headline_id",
        )
        == kept
    )


def test_smoothing_counts_dates_with_news_not_calendar_days(spark):
    rows = [(day(0), 0.3), (day(1), 0.6), (day(3), 0.0), (day(40), -0.3)]
    smoothed = smooth_sentiment(
        create_df(spark, rows, "news_date date, macro_sentiment double")
    )
    assert column(smoothed, "macro_sentiment_3d") == approx([0.3, 0.1])


def test_attach_sentiment_overwrites_existing_values_without_forward_fill(spark):
    panel = create_panel_df(spark, {"A": [1, 2]}).withColumn(
        "macro_sentiment", F.lit(9.0)
    )
    attached = attach_sentiment(
        panel, create_df(spark, [(day(0), 0.5, 3, 0.25)], schemas.DAILY_SENTIMENT)
    )
    assert [row[-4:] for row in sorted(attached.collect())] == [
        (0.5, 3, 0.25, True),
        (0.0, 0, 0.0, False),
    ]


def test_join_audit_detects_duplicate_and_missing_dates(spark):
    signal = create_df(
        spark, [(day(i), 0.0, 1, 0.0) for i in (0, 0, 1)], schemas.DAILY_SENTIMENT
    )
    assert join_audit(create_panel_df(spark, {"A": [1, 2, 3]}), signal).collect() == [
        (3, 4, False, 1, 75.0, True)
    ]


@pytest.mark.parametrize("folder", ["delivered_dir", "awkward_dir"])
def test_distinct_titles_are_estimated_within_two_percent(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    headlines = run_reference_query(data_dir, "clean_headlines").to_pandas()
    days = headlines.news_date.astype(str)
    estimates = news.approx_distinct_headlines(spark, data_dir).toPandas()
    actual = estimates.set_index(["grain", "period_label"]).sort_index()
    periods = {
        "day": days,
        "month": days.str[:7],
        "year": days.str[:4],
        "all": days.map(lambda _: "all"),
    }
    for grain, labels in periods.items():
        exact = headlines.groupby(labels).title.agg(["size", "nunique"])
        assert actual.loc[grain].headline_count.to_dict() == exact["size"].to_dict()
        assert actual.loc[grain].distinct_titles.to_dict() == approx(
            exact["nunique"].to_dict(), rel=0.02
        )
