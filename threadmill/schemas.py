"""Fixed schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw dump tables: one row per line of a JSON-lines dump file.
DUMP_SCHEMA = T.StructType(
    [
        T.StructField("dump_file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

ALLOWLIST_FILE_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

INGEST_LOG_SCHEMA = T.StructType(
    [
        T.StructField("dump_file", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("ingested_at", T.TimestampType(), False),
    ]
)

# Typed comments table C.
COMMENT_SCHEMA = T.StructType(
    [
        T.StructField("dump_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("id", T.LongType(), True),
        T.StructField("author", T.StringType(), True),
        T.StructField("distinguished", T.StringType(), True),
        T.StructField("text", T.StringType(), True),
        T.StructField("gilded", T.IntegerType(), True),
        T.StructField("created", T.TimestampType(), True),
        T.StructField("permalink", T.StringType(), True),
        T.StructField("score", T.IntegerType(), True),
        T.StructField("post_id", T.LongType(), True),
        T.StructField("contains_spoiler", T.BooleanType(), True),
        T.StructField("parent_comment_id", T.LongType(), True),
        T.StructField("subreddit", T.StringType(), True),
        T.StructField("subreddit_id", T.LongType(), True),
    ]
)
COMMENT_COLUMNS = [f.name for f in COMMENT_SCHEMA.fields]

# Typed posts table P.
POST_SCHEMA = T.StructType(
    [
        T.StructField("dump_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("id", T.LongType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("selftext", T.StringType(), True),
        T.StructField("author", T.StringType(), True),
        T.StructField("created", T.TimestampType(), True),
        T.StructField("gilded", T.IntegerType(), True),
        T.StructField("flair_text", T.StringType(), True),
        T.StructField("permalink", T.StringType(), True),
        T.StructField("score", T.LongType(), True),
        T.StructField("over_18", T.BooleanType(), True),
        T.StructField("spoiler", T.BooleanType(), True),
        T.StructField("subreddit", T.StringType(), True),
        T.StructField("subreddit_id", T.LongType(), True),
    ]
)
POST_COLUMNS = [f.name for f in POST_SCHEMA.fields]

# Rejected dump lines.
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("dump_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)

# The labelled dataset written by the export job.
DATASET_SCHEMA = T.StructType(
    [
        T.StructField("text", T.StringType(), True),
        T.StructField("spoiler", T.BooleanType(), True),
        T.StructField("permalink", T.StringType(), True),
        T.StructField("created", T.TimestampType(), True),
    ]
)
DATASET_COLUMNS = [f.name for f in DATASET_SCHEMA.fields]

# Reject reasons, in the order they are tested.
NOT_JSON = "not_json"
MISSING = "missing"
BAD_VALUE = "bad_value"
