"""Test that word weights are trained without shuffling the headlines. All headlines are synthetic."""

from tests.support import assert_same_rows, session_settings, create_df
from tests.test_plan_shapes import get_shuffle_keys
from tickerloom.operators import word_weights
from tickerloom.runtime.scratch import materialize
from tickerloom.runtime.sizing import MAX_BROADCAST_BYTES_SETTING


def test_training_avoids_headline_shuffle_and_matches_join_fallback(spark, monkeypatch):
    def materialize_spy(df, label):
        shuffle_keys.extend(get_shuffle_keys(df))
        return materialize(df, label)

    examples = [
        (["up", "day"], 0.02),
        (["down", "day"], -0.01),
        ([], 0.0),
        (None, 0.01),
    ] * 6 + [(["rare", "up"], 0.1)]
    rows = [(i, *example) for i, example in enumerate(examples)]
    labelled = create_df(
        spark, rows, "headline_id long, tokens array<string>, label double"
    )
    shuffle_keys = []
    with session_settings(spark, {MAX_BROADCAST_BYTES_SETTING: "0"}):
        expected = word_weights.learn_word_weights(labelled)
    monkeypatch.setattr(word_weights, "materialize", materialize_spy)
    assert_same_rows(word_weights.learn_word_weights(labelled), expected)
    assert set(shuffle_keys) == {"token"}
