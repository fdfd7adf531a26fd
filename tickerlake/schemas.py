"""Declared schemas. Inputs are never schema-inferred."""

from pyspark.sql import types as T

# The nine columns of a raw snapshot row, in table order.
RAW_COLUMNS = [
    "coin_id",
    "coin_name",
    "symbol",
    "price_usd",
    "market_cap",
    "market_cap_rank",
    "volume_24h",
    "price_change_24h",
    "fetched_at",
]

# Columns that follow fetched_at when choosing a coin's last row of a day;
# ties on fetched_at are broken by these, greatest first, in this order.
TIE_BREAK_COLUMNS = [
    "coin_name",
    "symbol",
    "price_usd",
    "market_cap",
    "market_cap_rank",
    "volume_24h",
    "price_change_24h",
]

MEASURE_COLUMNS = ["price_usd", "market_cap", "market_cap_rank", "volume_24h", "price_change_24h"]
DOUBLE_COLUMNS = ["price_usd", "market_cap", "volume_24h", "price_change_24h"]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("coin_id", T.StringType()),
        T.StructField("coin_name", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("market_cap", T.DoubleType()),
        T.StructField("market_cap_rank", T.LongType()),
        T.StructField("volume_24h", T.DoubleType()),
        T.StructField("price_change_24h", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Market API payload element: only the fields the ingest reads. The payload's
# own "price_change_24h" is a USD amount and is deliberately not read.
PAYLOAD_ELEMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("current_price", T.DoubleType()),
        T.StructField("market_cap", T.DoubleType()),
        T.StructField("market_cap_rank", T.LongType()),
        T.StructField("total_volume", T.DoubleType()),
        T.StructField("price_change_percentage_24h", T.DoubleType()),
    ]
)

# Payload field -> raw column.
PAYLOAD_TO_RAW = [
    ("id", "coin_id"),
    ("name", "coin_name"),
    ("symbol", "symbol"),
    ("current_price", "price_usd"),
    ("market_cap", "market_cap"),
    ("market_cap_rank", "market_cap_rank"),
    ("total_volume", "volume_24h"),
    ("price_change_percentage_24h", "price_change_24h"),
]

MARKET_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("collector", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

SNAPSHOT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

WATCHLIST_SCHEMA = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("coin_id", T.StringType()),
        T.StructField("slot", T.IntegerType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

FACT_COLUMNS = [
    "coin_id",
    "full_date",
    "price_usd",
    "market_cap",
    "market_cap_rank",
    "volume_24h",
    "price_change_24h",
]

HISTORY_COLUMNS = ["coin_id", "market_cap_rank", "valid_from", "valid_to", "is_current"]

SUMMARY_COLUMNS = [
    "coin_id",
    "coin_name",
    "symbol",
    "full_date",
    "price_usd",
    "market_cap",
    "market_cap_rank",
    "price_change_24h",
    "rank_changed_on",
    "previous_rank",
]

COMMENTARY_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("prompt", T.StringType()),
        T.StructField("commentary", T.StringType()),
        T.StructField("generated_at", T.TimestampType()),
    ]
)
