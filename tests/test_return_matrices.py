"""Test that watchlist return matrices are shuffled in packed form and serialized to CSV only on write."""

import math

from tests.support import create_returns_df, create_df
from tests.test_plan_shapes import get_shuffle_keys
from tickerloom import schemas
from tickerloom.operators.wide import csv_line, csv_lines, list_columns, returns_wide
from tickerloom.sources.tables import write_lines


def test_matrix_is_shuffled_by_month_and_written_as_daily_rows(spark, tmp_path):
    returns = create_returns_df(
        spark, {"A": [0.5, *[math.nan] * 30, 0.25], 'B"': [-1.0, 2.0]}
    )
    columns = list_columns(
        returns, create_df(spark, [(1, "A"), (1, 'B"')], schemas.WATCHLISTS)
    )
    matrices = returns_wide(returns, columns)
    assert not any("trade_date" in keys for keys in get_shuffle_keys(matrices))
    write_lines(csv_lines(matrices, columns), str(tmp_path), "list_id", csv_line())
    (file,) = tmp_path.glob("list_id=1/part-*")
    assert (
        file.read_text()
        == 'trade_date,"A","B"""\n2021-01-01,0.5,-1.0\n2021-01-02,,2.0\n2021-02-01,0.25,\n'
    )
