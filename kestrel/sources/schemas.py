"""Declared schemas of the feeds. Nothing is inferred from data."""

from pyspark.sql import types as T

USER_BEHAVIOR = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("seq", T.LongType()),
])

AD_CLICKS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("ts", T.LongType()),
])

MARKETING_EVENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ts", T.LongType()),
])

LOGINS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("seq", T.LongType()),
])

ORDER_EVENTS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("tx_id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("seq", T.LongType()),
])

RECEIPTS = T.StructType([
    T.StructField("tx_id", T.StringType()),
    T.StructField("pay_channel", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("seq", T.LongType()),
])

WATER_LEVELS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("vc", T.DoubleType()),
    T.StructField("seq", T.LongType()),
    T.StructField("proc_ms", T.LongType()),
])

TEMPERATURES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("seq", T.LongType()),
])

TEXT_FILE = T.StructType([
    T.StructField("line", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

ROW_IMAGE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("phone_num", T.StringType()),
])

# The change-log envelope: position, operation, time, origin, before and after images.
CHANGE_LOG = T.StructType([
    T.StructField("pos", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("source", T.StructType([
        T.StructField("db", T.StringType()),
        T.StructField("tbl", T.StringType()),
    ])),
    T.StructField("before", ROW_IMAGE),
    T.StructField("after", ROW_IMAGE),
])

CONTROL_FLAGS = T.StructType([
    T.StructField("ts", T.LongType()),
    T.StructField("flag", T.StringType()),
])

FEEDS = {
    "user_behavior": USER_BEHAVIOR,
    "ad_clicks": AD_CLICKS,
    "marketing_events": MARKETING_EVENTS,
    "logins": LOGINS,
    "order_events": ORDER_EVENTS,
    "receipts": RECEIPTS,
    "water_levels": WATER_LEVELS,
    "temperatures": TEMPERATURES,
    "sensor_lines": TEXT_FILE,
    "text_lines": TEXT_FILE,
    "customer_changes": CHANGE_LOG,
    "control_flags": CONTROL_FLAGS,
}
