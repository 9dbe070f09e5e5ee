"""Schema definitions for all input and stage tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by the given ``fields``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


PANEL_KEY = ("ticker", "trade_date")
PRICES = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUES = (*PRICES, "volume")
_BAR = schema(**dict.fromkeys(PRICES, DOUBLE), volume=LONG)

# Inputs
RAW_BARS = schema(
    schema(bar_id=LONG, date_text=STRING), _BAR, ticker=STRING, loaded_at=TIMESTAMP
)
BAR_FILES = schema(file_id=LONG, ticker=STRING, fetched_at=TIMESTAMP, csv_text=STRING)
WATCHLISTS = schema(list_id=LONG, ticker=STRING)
MODEL_SCORES = schema(
    score_id=LONG,
    trade_date=DATE,
    ticker=STRING,
    prediction=DOUBLE,
    scored_at=TIMESTAMP,
)
HEADLINES = schema(
    headline_id=LONG,
    date_text=STRING,
    title=STRING,
    outlet=STRING,
    received_at=TIMESTAMP,
)
NEWS_FILES = schema(file_id=LONG, received_at=TIMESTAMP, csv_text=STRING)
LEXICON = schema(token=STRING, valence=DOUBLE)
MODIFIERS = schema(token=STRING, kind=STRING)

# Stages
PANEL = schema(schema(ticker=STRING, trade_date=DATE), _BAR)
COLLECTED_BARS = schema(schema(file_id=LONG), PANEL)

_SENTIMENT = schema(
    macro_sentiment=DOUBLE, macro_news_volume=LONG, macro_sentiment_3d=DOUBLE
)
SENTIMENT_COLUMNS = tuple(_SENTIMENT.names)
DAILY_SENTIMENT = schema(schema(news_date=DATE), _SENTIMENT)

TECHNICAL_FEATURES = (
    "price_to_sma_20",
    "volatility_14d",
    "rsi_14",
    "return_lag1",
    "return_lag2",
    "return_lag3",
    "obv_signal",
    "macd_histogram",
    "bb_width",
    "cross_sectional_z",
)
# Maps each interaction feature to the technical feature that is multiplied by daily sentiment.
INTERACTIONS = {
    "sentiment_x_vol": "volatility_14d",
    "sentiment_x_zscore": "cross_sectional_z",
    "sentiment_x_sma": "price_to_sma_20",
}
_LABELS = ("log_return", "target_fwd_return", "target")
FEATURES = schema(
    PANEL,
    _SENTIMENT,
    **dict.fromkeys((*_LABELS, *TECHNICAL_FEATURES, *INTERACTIONS), DOUBLE)
)
NON_FEATURES = (*PANEL.names, *_LABELS)
_MODEL_INPUT = StructType(
    [field for field in FEATURES if field.name not in NON_FEATURES]
)
MODEL_FEATURES = tuple(_MODEL_INPUT.names)
LATEST_FEATURES = schema(
    schema(ticker=STRING, trade_date=DATE),
    _MODEL_INPUT,
    is_complete=BOOLEAN,
    is_current=BOOLEAN,
)

FOLDS = schema(
    fold=INT,
    train_start=DATE,
    train_end=DATE,
    test_start=DATE,
    test_end=DATE,
    train_rows=LONG,
    test_rows=LONG,
)
PREDICTIONS = schema(FEATURES, prediction=DOUBLE, fold=INT)
IMPORTANCES = schema(fold=INT, feature=STRING, test_start=DATE, importance=DOUBLE)
BACKTEST_INPUT = schema(
    ticker=STRING,
    trade_date=DATE,
    prediction=DOUBLE,
    volatility_14d=DOUBLE,
    target_fwd_return=DOUBLE,
)
NEXT_DAY_PICKS = schema(
    daily_rank=INT,
    trade_date=DATE,
    train_rows=LONG,
    candidate_count=LONG,
    ticker=STRING,
    prediction=DOUBLE,
    volatility_14d=DOUBLE,
    position_weight=DOUBLE,
)
PORTFOLIO = schema(
    trade_date=DATE,
    strategy_return=DOUBLE,
    benchmark_return=DOUBLE,
    strategy_equity=DOUBLE,
    benchmark_equity=DOUBLE,
)
