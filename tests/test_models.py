import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.support import (
    column,
    day,
    create_panel_df,
    session_settings,
    run_reference_query,
    create_df,
)
from tickerloom import schemas
from tickerloom.operators.word_weights import WordModelConfig, labelled_headlines
from tickerloom.plans import news, stages
from tickerloom.runtime.scratch import materialize
from tickerloom.runtime.sizing import MAX_BROADCAST_BYTES_SETTING

FEATURE_NAMES = ["signal", "noise", "macro_sentiment", "constant"]


@pytest.fixture(scope="module")
def frame() -> pd.DataFrame:
    """Synthetic features for 40 tickers over 100 dates. Only ``signal`` is predictive of the label."""
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        [(f"T{ticker}", day(i)) for ticker in range(40) for i in range(100)],
        columns=list(schemas.PANEL_KEY),
    )
    pdf = pdf.assign(
        **{name: rng.normal(size=len(pdf)) for name in FEATURE_NAMES[:3]}, constant=0.1
    )
    return pdf.assign(
        target=0.1 * pdf.signal + rng.normal(0, 0.2, len(pdf)), noise=pdf.noise + 1e6
    )


@pytest.fixture(scope="module")
def features(spark, frame):
    return materialize(spark.createDataFrame(frame), "features")


def test_headline_label_is_next_market_return_within_a_week(spark):
    is_market_closed = F.col("trade_date").between(day(3), day(9))
    panel = create_panel_df(
        spark, {"A": np.exp([0, 1, 3, 3, 3, 3, 3, 3, 3, 3, 7])}
    ).where(~is_market_closed)
    headlines = create_df(
        spark,
        [(i, day(i), "Up, up!") for i in (0, 1, 2, 3, 10)],
        "headline_id long, news_date date, title string",
    )
    assert sorted(labelled_headlines(headlines, panel).collect()) == [
        (0, ["up"], approx(1)),
        (1, ["up"], approx(2)),
        (3, ["up"], approx(4)),
    ]


@pytest.mark.parametrize(
    ("folder", "settings"),
    [
        ("delivered_dir", {}),
        ("delivered_dir", {MAX_BROADCAST_BYTES_SETTING: "0"}),
        ("awkward_dir", {}),
    ],
    ids=["broadcast", "too many words to broadcast", "awkward"],
)
def test_word_weights_converge_to_ridge_solution(request, spark, folder, settings):
    data_dir = request.getfixturevalue(folder)
    config = WordModelConfig()
    with session_settings(spark, settings):
        actual = news.learned_lexicon(spark, data_dir).toPandas().set_index("token")
    lexicon = pd.read_parquet(f"{data_dir}/sentiment_lexicon.parquet").set_index(
        "token"
    )
    np.testing.assert_array_equal(actual.valence, lexicon.valence.reindex(actual.index))
    documents = labelled_headlines(
        stages.news(spark, data_dir), stages.panel(spark, data_dir)
    ).toPandas()
    words = run_reference_query(data_dir, "headline_words").to_pandas()
    counts = (
        words[words.headline_id.isin(documents.headline_id)]
        .groupby("token")
        .headline_id.nunique()
    )
    assert actual.headline_count.to_dict() == counts[counts >= 5].to_dict()

    x = np.array(
        [actual.index.isin(tokens) for tokens in documents.tokens], dtype=float
    )
    y = documents.label.to_numpy()
    centred = x - x.mean(axis=0)
    optimal_weights = np.linalg.solve(
        centred.T @ centred / len(y) + config.penalty * np.eye(len(actual)),
        centred.T @ y / len(y),
    )

    def compute_loss_reduction(weights, intercept):
        return (
            y.var()
            - np.mean((x @ weights + intercept - y) ** 2)
            - config.penalty * weights @ weights
        )

    actual_reduction = compute_loss_reduction(
        actual.token_weight.to_numpy(), actual.intercept.iloc[0]
    )
    assert actual_reduction >= 0.995 * compute_loss_reduction(
        optimal_weights, y.mean() - x.mean(axis=0) @ optimal_weights
    )


def test_learned_lexicon_is_empty_without_headlines(spark, empty_dir):
    assert news.learned_lexicon(spark, empty_dir).collect() == []
