"""Declared schemas of the two event logs and of the daily slice table."""

from pyspark.sql import types as T

# Attributes copied onto every event row; on a message they describe the sender.
ATTRIBUTE_FIELDS = [
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
]
ATTRIBUTES = [f.name for f in ATTRIBUTE_FIELDS]

FEED_ACTIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
    ]
    + ATTRIBUTE_FIELDS
)

MESSAGE_ACTIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
    ]
    + ATTRIBUTE_FIELDS
)

# The six measures of the slice table, in table order.
SLICE_MEASURES = [
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
]

# The slice table as this library writes it: counts widened to bigint.
ACTIVITY_SLICES = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("dimension_value", T.StringType()),
    ]
    + [T.StructField(m, T.LongType()) for m in SLICE_MEASURES]
)
