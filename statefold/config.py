"""Names, schemas and defaults shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Event names that take the typed (Avro) route; every other name goes to the JSON topic.
TYPED_EVENT_NAMES = ("add", "delete")

# Topic names: typed events, free-form events.
TYPED_TOPIC = "event_schema"
JSON_TOPIC = "event"

# Registry subject under which the typed topic's value schemas are registered.
TYPED_SUBJECT = "event_schema-value"

# Schema id the producer frames typed messages with.
PRODUCER_SCHEMA_ID = 1

# Numeric event codes: add 1, delete 2, update 3.
EVENT_CODES = {"add": 1, "delete": 2, "update": 3}

# Number of groups users are spread over: the group is the user id modulo this.
GROUP_COUNT = 2

# Reject reasons, in the order they are checked.
REJECT_REASONS = (
    "bad_avro",
    "bad_json",
    "bad_seq",
    "bad_id",
    "bad_name",
    "bad_details",
    "unknown_user",
)

# Application log level ranks.
LEVEL_RANKS = {"DEBUG": 10, "INFO": 20, "WARNING": 30, "ERROR": 40, "CRITICAL": 50}
# Loggers whose records below ERROR are dropped.
QUIET_LOGGERS = ("werkzeug", "my_module")
# Days of log files kept per sink: the current one and 31 rotated ones.
LOG_DAYS_KEPT = 32

STATE_KEY = ("user_id", "group_id")

STATE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.IntegerType(), False),
        T.StructField("group_id", T.IntegerType(), False),
        T.StructField("details", T.MapType(T.StringType(), T.StringType()), True),
        T.StructField("event_timestamp", T.TimestampType(), True),
        T.StructField("name", T.StringType(), True),
    ]
)

TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

WEB_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_seq", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("finished_at", T.TimestampType(), True),
        T.StructField("method", T.StringType(), True),
        T.StructField("path", T.StringType(), True),
        T.StructField("query_string", T.StringType(), True),
        T.StructField("host", T.StringType(), True),
        T.StructField("remote_addr", T.StringType(), True),
        T.StructField("forwarded_for", T.StringType(), True),
        T.StructField("request_id", T.StringType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("seq", T.LongType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("raw", T.BinaryType(), True),
    ]
)

STATE_COLUMNS = [f.name for f in STATE_SCHEMA.fields]
