"""Input schemas and column groups shared by the models."""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Use precision 28 to preserve scale 9: Spark reduces the scale when subtracting 38-digit decimals.
MONEY = DecimalType(28, 9)

EXTRACTED_AT = "_extracted_at"
LOADED_AT = "_loaded_at"
SOURCE_SERIES = "_source_series"

BAR_KEY = ("ticker", "trade_date")
PRICES = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUES = (*PRICES, "volume")
RAW_BAR_VALUES = ("open", "high", "low", "close", "volume")
PROFILE = ("company_name", "sector", "industry", "exchange", "currency", "market_cap")
RAW_PROFILE = (
    "Name",
    "Sector",
    "Industry",
    "Exchange",
    "Currency",
    "MarketCapitalization",
)

MA_7 = "close_ma_7_session"
MA_30 = "close_ma_30_session"
MA_50 = "close_ma_50_session"
VOLATILITY = "volatility_30_session_annualized"
TREND_FLAG = "golden_cross_flag"
METRICS = (MA_7, MA_30, MA_50, VOLATILITY, TREND_FLAG)

# Labels for a true, false and null trend flag, respectively.
UPTREND = "Uptrend"
DOWNTREND = "Downtrend"
NO_TREND = "Insufficient history"

# Known sector values returned by the quote API.
SECTORS = (
    "TECHNOLOGY",
    "COMMUNICATION SERVICES",
    "CONSUMER CYCLICAL",
    "CONSUMER DEFENSIVE",
    "FINANCIAL SERVICES",
    "HEALTHCARE",
    "ENERGY",
    "INDUSTRIALS",
    "UTILITIES",
    "REAL ESTATE",
    "BASIC MATERIALS",
)


def raw_schema(*names: str) -> StructType:
    """Build a raw table schema where every column is a string except the extraction timestamp."""
    return StructType(
        [
            StructField(n, TimestampType() if n == EXTRACTED_AT else StringType())
            for n in names
        ]
    )


RESPONSES = StructType(
    [
        StructField("response_id", LongType()),
        StructField("run_id", LongType()),
        StructField("symbol", StringType()),
        StructField("function", StringType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
        StructField(EXTRACTED_AT, TimestampType()),
    ]
)
