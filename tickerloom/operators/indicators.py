"""Returns and technical indicators computed over each ticker's history.

Every step adds columns to a clean panel through windows partitioned by ticker, so any chain of them costs one shuffle.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.parsing import finite_or_null
from tickerloom.functions.windows import (
    ticker_window,
    preceding_window,
    rolling,
    expanding_window,
    trailing_window,
)

# obv_signal has the longest warm-up: its first value is on a ticker's 21st row.
WARM_UP_ROWS = 20
EMA_SPANS = {"ema_9": 9, "ema_12": 12, "ema_26": 26}
# The columns of all_indicators that depend on a ticker's full history rather than a trailing window.
RUNNING_COLUMNS = ("obv", *EMA_SPANS)

# Weights within one EMA block differ by a factor of at most e^300, well below overflow.
_MAX_DECAY_PER_BLOCK = 300


def _with_helper_columns(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a step with temporary ``_row`` (1-based), ``_previous_close``, ``_gain`` and ``_move`` columns.

    The last two are the positive part and absolute value of the change in close. Nested steps reuse the columns.
    """

    @wraps(step)
    def wrapper(panel: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        if "_row" in panel.columns:
            return step(panel, *args, **kwargs)
        window = ticker_window()
        window_cols = {
            "_row": F.row_number().over(window),
            "_previous_close": F.lag("close_price").over(window),
        }
        change = F.coalesce(_close_change(), F.lit(0.0))
        change_cols = {"_gain": F.greatest(change, F.lit(0.0)), "_move": F.abs(change)}
        return step(
            panel.withColumns(window_cols).withColumns(change_cols), *args, **kwargs
        ).drop(*window_cols, *change_cols)

    return wrapper


@_with_helper_columns
def all_indicators(panel: DataFrame) -> DataFrame:
    """Add all indicators with their default parameters. Spark prunes those that are not selected downstream."""
    return macd(trailing_indicators(panel))


@_with_helper_columns
def trailing_indicators(panel: DataFrame) -> DataFrame:
    """Add all non-EMA indicators. Except for the ``obv`` level, they look back at most :data:`WARM_UP_ROWS` rows.

    Independent steps are adjacent so that Spark can collapse them into one window operator.
    """
    return (
        panel.transform(bollinger_bands)
        .transform(log_return)
        .transform(on_balance_volume)
        .transform(forward_return)
        .transform(return_lags)
        .transform(rolling_volatility)
        .transform(rsi)
        .transform(obv_signal)
    )


@_with_helper_columns
def continue_indicators(tail: DataFrame) -> DataFrame:
    """Compute :func:`all_indicators` and ``bar_count`` (row number in the full history) from each history's tail.

    If a ticker's first row has ``bar_count`` and :data:`RUNNING_COLUMNS`, they seed the computation and the results
    match a full recompute. The trailing windows still need their 20 warm-up rows.
    """
    seeded_df = tail.withColumnsRenamed(
        {name: f"_start_{name}" for name in ("bar_count", *RUNNING_COLUMNS)}
    )
    row_offset = F.first(F.coalesce(_start(seeded_df, "bar_count") - 1, F.lit(0))).over(
        expanding_window(ticker_window())
    )
    numbered_df = seeded_df.withColumn(
        "bar_count", (F.col("_row") + row_offset).cast("long")
    )
    return all_indicators(numbered_df).drop(
        *(set(seeded_df.columns) - set(tail.columns))
    )


@_with_helper_columns
def log_return(panel: DataFrame) -> DataFrame:
    """Add ``log_return`` from the previous row's close; null on the first row or if either close is not positive."""
    prev_close = F.col("_previous_close")
    return panel.withColumn(
        "log_return",
        F.when(
            prev_close > 0, F.log(finite_or_null(F.col("close_price") / prev_close))
        ),
    )


def forward_return(panel: DataFrame) -> DataFrame:
    """Add ``target_fwd_return``: the next row's log return, realised by a position opened on this row."""
    return panel.withColumn(
        "target_fwd_return", F.lead("log_return").over(ticker_window())
    )


def return_lags(panel: DataFrame, lags: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Add ``return_lag<k>``: the log return ``k`` rows earlier."""
    window = ticker_window()
    return panel.withColumns(
        {f"return_lag{lag}": F.lag("log_return", lag).over(window) for lag in lags}
    )


def rolling_volatility(panel: DataFrame, rows: int = 14) -> DataFrame:
    """Add ``volatility_<rows>d``: the sample standard deviation of the trailing log returns, not annualised."""
    return panel.withColumn(
        f"volatility_{rows}d",
        rolling(F.stddev_samp, "log_return", rows, ticker_window()),
    )


@_with_helper_columns
def price_to_sma(panel: DataFrame, rows: int = 20) -> DataFrame:
    """Add the simple moving average ``sma_<rows>`` and ``price_to_sma_<rows>``, the close's relative distance to it."""
    sma_col = f"sma_{rows}"
    sma_df = panel.withColumn(
        sma_col,
        _null_before_row(
            rows, F.avg("close_price").over(trailing_window(ticker_window(), rows))
        ),
    )
    return sma_df.withColumn(
        f"price_to_{sma_col}", F.try_divide("close_price", sma_col) - 1
    )


@_with_helper_columns
def bollinger_bands(
    panel: DataFrame, rows: int = 20, deviations: float = 2
) -> DataFrame:
    """Add the :func:`price_to_sma` columns, bands at SMA +/- ``deviations`` standard deviations, and ``bb_width``."""
    sma = F.col(f"sma_{rows}")
    half_width = F.col("_std") * deviations
    std_df = panel.withColumn(
        "_std",
        F.stddev_samp("close_price").over(trailing_window(ticker_window(), rows)),
    )
    bands = {
        "upper_band": sma + half_width,
        "lower_band": sma - half_width,
        "bb_width": F.try_divide(half_width * 2, sma),
    }
    return price_to_sma(std_df, rows).withColumns(bands).drop("_std")


@_with_helper_columns
def rsi(panel: DataFrame, rows: int = 14) -> DataFrame:
    """Add ``rsi_<rows>``: gains as a percentage of absolute price changes over the trailing window, without smoothing.

    The first row counts as no change, so the index starts on row ``rows``. It is null where the price is flat.
    """
    window = trailing_window(ticker_window(), rows)
    total_gain = F.sum("_gain").over(window)
    total_abs_change = F.sum("_move").over(window)
    return panel.withColumn(
        f"rsi_{rows}",
        _null_before_row(rows, F.try_divide(total_gain, total_abs_change) * 100),
    )


@_with_helper_columns
def on_balance_volume(panel: DataFrame) -> DataFrame:
    """Add ``obv``: the running sum of volume signed by the change in close; null on the first row."""
    signed_volume = F.coalesce(
        F.signum(_close_change()) * F.col("volume"), _start(panel, "obv")
    )
    return panel.withColumn(
        "obv", F.sum(signed_volume).over(expanding_window(ticker_window()))
    )


@_with_helper_columns
def obv_signal(panel: DataFrame, rows: int = 20) -> DataFrame:
    """Add ``obv_signal``: the rolling z-score of ``obv``; null where ``obv`` is constant over the window."""
    window = trailing_window(ticker_window(), rows)
    z_score = F.try_divide(
        F.col("obv") - F.avg("obv").over(window), F.stddev_samp("obv").over(window)
    )
    return panel.withColumn("obv_signal", _null_before_row(rows + 1, z_score))


def ema(panel: DataFrame, column: str, spans: Mapping[str, int]) -> DataFrame:
    """Add an exponential moving average of ``column`` for each entry in ``spans``. Nulls are skipped and yield null.

    Each starts at the first value and then follows ``y = (1 - a) * previous y + a * x`` with ``a = 2 / (span + 1)``.
    """
    value, window = F.col(column), ticker_window()
    prev_value = F.last(value, ignorenulls=True).over(preceding_window(window))
    numbered_df = panel.withColumns(
        {"_row": F.count(value).over(expanding_window(window)), "_previous": prev_value}
    )
    deviations_df = _ema_deviations(numbered_df, value, F.col("_previous"), spans)
    return deviations_df.select(
        *panel.drop(*spans).columns,
        *((value - F.col(name)).alias(name) for name in spans),
    )


@_with_helper_columns
def macd(
    panel: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Add ``ema_<span>`` per span, ``macd_line`` (fast minus slow), its EMA ``macd_signal``, and ``macd_histogram``.

    By partial fractions, an EMA of an EMA is a weighted sum of the two single EMAs, unless their spans are equal.
    With distinct spans, the signal therefore needs no second pass over the MACD line.
    """
    close = F.col("close_price")
    spans = {f"ema_{span}": span for span in (signal, fast, slow)}
    deviations_df = _ema_deviations(panel, close, F.col("_previous_close"), spans)
    deviation = {span: F.col(name) for name, span in spans.items()}
    columns = {
        **{name: close - deviation[span] for name, span in spans.items()},
        "macd_line": deviation[slow] - deviation[fast],
    }

    def smoothing_residual(span: int) -> Column:
        decay = _decay_factor(span)
        signal_decay = _decay_factor(signal)
        return (
            deviation[signal] * (decay * (1 - signal_decay))
            - deviation[span] * (signal_decay * (1 - decay))
        ) / (decay - signal_decay)

    if signal in (fast, slow):
        signal_df = ema(
            deviations_df.withColumns(columns), "macd_line", {"macd_signal": signal}
        )
    else:
        signal_line = (
            columns["macd_line"] - smoothing_residual(slow) + smoothing_residual(fast)
        )
        signal_df = deviations_df.withColumns({**columns, "macd_signal": signal_line})
    return signal_df.withColumn(
        "macd_histogram", F.col("macd_line") - F.col("macd_signal")
    )


def _start(panel: DataFrame, name: str) -> Column:
    """Return the seed value of a running column; null unless :func:`continue_indicators` provides one."""
    return (
        F.col(f"_start_{name}")
        if f"_start_{name}" in panel.columns
        else F.lit(None).cast("double")
    )


def _close_change() -> Column:
    return F.col("close_price") - F.col("_previous_close")


def _null_before_row(first_row: int, value: Column) -> Column:
    return F.when(F.col("_row") >= first_row, value)


def _decay_factor(span: int) -> float:
    """Return the EMA decay ``1 - a``, floored at a negligible value to avoid division by zero for a span of 1."""
    if span < 1:
        raise ValueError(
            f"An exponential average needs a span of at least 1, not {span}."
        )
    return max(1 - 2 / (span + 1), 1e-30)


def _block_rows(span: int) -> int:
    """Return the block size, rounded down to a power of four so that similar spans share blocks and a single sort."""
    return 4 ** math.floor(
        math.log(_MAX_DECAY_PER_BLOCK / -math.log(_decay_factor(span)), 4)
    )


def _ema_deviations(
    df: DataFrame, value: Column, prev_value: Column, spans: Mapping[str, int]
) -> DataFrame:
    """Compute ``value`` minus each of its EMAs, expressed as running sums so that window functions can be used.

    With ``q = 1 - a``, the deviation is the cumulative sum of changes, each decayed by ``q`` per row. At row ``j`` it is
    ``q^(j+1) * sum(change * q^-j)``. To avoid overflow, ``j`` resets in every block of rows and the previous block's
    result is carried over; older blocks have weights below e^-75. A constant series has a deviation of exactly 0.
    """
    for block_size in sorted(set(map(_block_rows, spans.values()))):
        decay_factors = {
            name: _decay_factor(span)
            for name, span in spans.items()
            if _block_rows(span) == block_size
        }
        block_window = expanding_window(
            Window.partitionBy("ticker", "_block").orderBy("trade_date")
        )
        history_window = preceding_window(
            Window.partitionBy("ticker").orderBy("_block", "trade_date")
        )
        offset = (F.col("_row") - 1) % block_size
        is_block_end = offset == block_size - 1

        powers, block_sums, deviations = {}, {}, {}
        for name, decay in decay_factors.items():
            power = F.col(f"{name}_power")
            block_sum = F.col(name)
            powers[f"{name}_power"] = F.exp(offset * math.log(decay))
            change = F.coalesce(
                value - prev_value, (value - _start(df, name)) / decay, F.lit(0.0)
            )
            block_sums[name] = F.sum(change / power).over(block_window) * power * decay
            prev_block_sum = F.last(
                F.when(is_block_end, block_sum), ignorenulls=True
            ).over(history_window)
            deviations[name] = block_sum + F.coalesce(
                prev_block_sum * power * decay, F.lit(0.0)
            )
        blocks_df = df.withColumns(
            {"_block": F.expr(f"(_row - 1) div {block_size}"), **powers}
        )
        df = (
            blocks_df.withColumns(block_sums)
            .withColumns(deviations)
            .drop("_block", *powers)
        )
    return df
