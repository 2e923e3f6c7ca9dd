"""Parse JSON-lines dump tables into typed comments and posts, with a quarantine.

A dump table has one row per line of a dump file: ``dump_file``, ``line_no`` and
the raw ``line``. Parsing happens once per line, into Spark's VARIANT type, and
every field is then checked and converted with Column expressions, so nothing
leaves the JVM and no line can fail the job. Each line gets either the typed
columns or the first reason it is rejected:

* ``not_json``: the trimmed line is not exactly one JSON object (bad syntax,
  blank, an array, text after the object);
* ``missing``: a required key is absent or null;
* ``bad_value``: a key holds a value of the wrong type or format.

Accepted plus rejected rows always equal the input lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill import schemas
from threadmill.functions import json_values as J
from threadmill.functions.ids import after_last_underscore, decode_base36, decode_prefixed_id
from threadmill.functions.spoilers import has_spoiler
from threadmill.functions.text import strip_nul
from threadmill.functions.times import epoch_to_timestamp
from threadmill.session import spread

def _false() -> Column:
    return F.lit(False)


@dataclass(frozen=True)
class Checked:
    """A converted field.

    ``value`` is NULL when the key is absent or its value is invalid;
    ``missing`` says the key counts as a missing required key; ``may_be_null``
    says a NULL ``value`` is legitimate. Any other NULL ``value`` is a bad value.
    """

    value: Column
    missing: Column
    may_be_null: Column


def _absent(k: Column) -> Column:
    return k.isin(J.MISSING, J.NULL)


def required_string(v: Column, k: Column) -> Checked:
    return Checked(F.when(k == J.STRING, J.as_string(v)), _absent(k), _false())


def optional_string(v: Column, k: Column) -> Checked:
    return Checked(F.when(k == J.STRING, J.as_string(v)), _false(), _absent(k))


def comment_id(v: Column, k: Column) -> Checked:
    """A string, or a JSON integer read as its digits, decoded after the last ``_``."""
    value = F.when(
        k.isin(J.STRING, J.INTEGER), decode_base36(after_last_underscore(J.as_string(v)))
    )
    return Checked(value, _absent(k), _false())


def prefixed_id(v: Column, k: Column) -> Checked:
    """A string such as ``t3_abc``, decoded after the last ``_``."""
    return Checked(F.when(k == J.STRING, decode_prefixed_id(J.as_string(v))), _absent(k), _false())


def optional_prefixed_id(v: Column, k: Column) -> Checked:
    """Like :func:`prefixed_id`, but missing, null or empty gives NULL."""
    s = J.as_string(v)
    empty = _absent(k) | ((k == J.STRING) & (s == ""))
    return Checked(F.when(k == J.STRING, decode_prefixed_id(s)), _false(), empty)


def bare_id(v: Column, k: Column) -> Checked:
    """A string of base-36 digits with no prefix removed."""
    return Checked(F.when(k == J.STRING, decode_base36(J.as_string(v))), _absent(k), _false())


def epoch_seconds(v: Column, k: Column) -> Checked:
    """An integer, a number (truncated) or a string of digits, as UTC epoch seconds."""
    s = J.as_string(v)
    seconds = (
        F.when(k.isin(J.INTEGER, J.NUMBER), J.truncated(v, "bigint"))
        .when((k == J.STRING) & s.rlike(r"^[0-9]+\z"), s.try_cast("bigint"))
    )
    return Checked(epoch_to_timestamp(seconds), _absent(k), _false())


def gilded_count(v: Column, k: Column) -> Checked:
    """An integer; ``false`` is 0 and ``true`` 1."""
    value = (
        F.when(k == J.INTEGER, J.truncated(v, "int"))
        .when(k == J.BOOLEAN, F.when(J.as_boolean(v), F.lit(1)).otherwise(F.lit(0)))
    )
    return Checked(value, _absent(k), _false())


def count_or_zero(spark_type: str):
    """Missing, null, zero, ``false`` or ``""`` give 0; else an integer, a signed
    digit string or a number truncated toward zero."""

    def rule(v: Column, k: Column) -> Checked:
        s = J.as_string(v)
        zero = F.lit(0).cast(spark_type)
        value = (
            F.when(_absent(k), zero)
            .when(k == J.BOOLEAN, F.when(~J.as_boolean(v), zero))
            .when(k.isin(J.INTEGER, J.NUMBER), J.truncated(v, spark_type))
            .when((k == J.STRING) & (s == ""), zero)
            .when((k == J.STRING) & s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast(spark_type))
        )
        return Checked(value, _false(), _false())

    return rule


def flag(v: Column, k: Column) -> Checked:
    """True only for JSON ``true``; missing, null and ``false`` give false."""
    value = F.when(_absent(k), _false()).when(k == J.BOOLEAN, J.as_boolean(v))
    return Checked(value, _false(), _false())


def string_or_empty(v: Column, k: Column) -> Checked:
    """A string; missing gives ``""``; an explicit null counts as missing."""
    value = F.when(k == J.MISSING, F.lit("")).when(k == J.STRING, J.as_string(v))
    return Checked(value, k == J.NULL, _false())


COMMENT_FIELDS = {
    "id": comment_id,
    "author": required_string,
    "body": required_string,
    "gilded": gilded_count,
    "created_utc": epoch_seconds,
    "link_id": prefixed_id,
    "parent_id": prefixed_id,
    "subreddit": required_string,
    "subreddit_id": prefixed_id,
    "distinguished": optional_string,
    "permalink": optional_string,
    "score": count_or_zero("int"),
}

POST_FIELDS = {
    "id": bare_id,
    "url": required_string,
    "permalink": required_string,
    "created_utc": epoch_seconds,
    "title": string_or_empty,
    "selftext": string_or_empty,
    "author": optional_string,
    "link_flair_text": optional_string,
    "subreddit": optional_string,
    "gilded": count_or_zero("int"),
    "score": count_or_zero("bigint"),
    "over_18": flag,
    "spoiler": flag,
    "subreddit_id": optional_prefixed_id,
}


def _check_fields(dump: DataFrame, fields: dict) -> DataFrame:
    """Parse each line once and convert every field.

    Returns the dump columns plus ``_not_json``, ``_v_<key>`` (the raw VARIANT
    value), ``_m_<key>`` (counts as missing), ``_n_<key>`` (NULL allowed) and
    ``_x_<key>`` (the converted value). Each stage is its own projection, so
    the parse, the field lookups and the conversions run once per line.
    """
    keys = list(fields)
    trimmed = J.trim_space(F.col("line"))
    staged = dump.select("dump_file", "line_no", "line", trimmed.alias("_t"))
    obj, ok = J.parse_single_object(F.col("_t"))
    staged = staged.select("dump_file", "line_no", "line", F.when(ok, obj).alias("_o"))
    staged = staged.select(
        "dump_file",
        "line_no",
        "line",
        F.col("_o").isNull().alias("_not_json"),
        *[J.field(F.col("_o"), key).alias(f"_v_{key}") for key in keys],
    )
    staged = staged.select(
        "*", *[F.schema_of_variant(F.col(f"_v_{key}")).alias(f"_s_{key}") for key in keys]
    )
    staged = staged.select(
        "*", *[J.kind_of_schema(F.col(f"_s_{key}")).alias(f"_k_{key}") for key in keys]
    )
    checked = {key: rule(F.col(f"_v_{key}"), F.col(f"_k_{key}")) for key, rule in fields.items()}
    return staged.select(
        "dump_file",
        "line_no",
        "line",
        "_not_json",
        *[F.col(f"_v_{key}") for key in keys],
        *[c.missing.alias(f"_m_{key}") for key, c in checked.items()],
        *[c.may_be_null.alias(f"_n_{key}") for key, c in checked.items()],
        *[c.value.alias(f"_x_{key}") for key, c in checked.items()],
    )


def _reason(keys: list[str]) -> Column:
    any_missing = F.greatest(*[F.col(f"_m_{key}") for key in keys])
    any_bad = F.greatest(
        *[F.col(f"_x_{key}").isNull() & ~F.col(f"_n_{key}") for key in keys]
    )
    return (
        F.when(F.col("_not_json"), F.lit(schemas.NOT_JSON))
        .when(any_missing, F.lit(schemas.MISSING))
        .when(any_bad, F.lit(schemas.BAD_VALUE))
    )


def _x(key: str) -> Column:
    return F.col(f"_x_{key}")


def _accept_repeated_keys(dump: DataFrame) -> None:
    """Let the session's JSON parser take objects that repeat a key; the last value counts."""
    dump.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_comment_dump(dump: DataFrame) -> DataFrame:
    """Every comment dump line with ``reason`` (NULL when accepted) and the typed columns.

    ``parent_comment_id`` is NULL when ``parent_id`` equals ``link_id`` as text;
    ``text`` is ``body`` without U+0000; ``contains_spoiler`` follows
    :func:`threadmill.functions.spoilers.has_spoiler`.
    """
    _accept_repeated_keys(dump)
    staged = _check_fields(dump, COMMENT_FIELDS)
    top_level = J.as_string(F.col("_v_parent_id")) == J.as_string(F.col("_v_link_id"))
    typed = staged.select(
        "dump_file",
        "line_no",
        "line",
        _reason(list(COMMENT_FIELDS)).alias("reason"),
        _x("id").alias("id"),
        _x("author").alias("author"),
        _x("distinguished").alias("distinguished"),
        strip_nul(_x("body")).alias("text"),
        _x("gilded").alias("gilded"),
        _x("created_utc").alias("created"),
        _x("permalink").alias("permalink"),
        _x("score").alias("score"),
        _x("link_id").alias("post_id"),
        F.when(~top_level, _x("parent_id")).alias("parent_comment_id"),
        _x("subreddit").alias("subreddit"),
        _x("subreddit_id").alias("subreddit_id"),
    )
    return fence(
        typed.withColumn(
            "contains_spoiler", F.when(F.col("reason").isNull(), has_spoiler(F.col("text")))
        )
    )


def parse_post_dump(dump: DataFrame) -> DataFrame:
    """Every post dump line with ``reason`` (NULL when accepted) and the typed columns."""
    _accept_repeated_keys(dump)
    staged = _check_fields(dump, POST_FIELDS)
    typed = staged.select(
        "dump_file",
        "line_no",
        "line",
        _reason(list(POST_FIELDS)).alias("reason"),
        _x("id").alias("id"),
        _x("title").alias("title"),
        _x("url").alias("url"),
        strip_nul(_x("selftext")).alias("selftext"),
        _x("author").alias("author"),
        _x("created_utc").alias("created"),
        _x("gilded").alias("gilded"),
        _x("link_flair_text").alias("flair_text"),
        _x("permalink").alias("permalink"),
        _x("score").alias("score"),
        _x("over_18").alias("over_18"),
        _x("spoiler").alias("spoiler"),
        _x("subreddit").alias("subreddit"),
        _x("subreddit_id").alias("subreddit_id"),
    )
    return fence(typed)


def spread_lines(dump: DataFrame) -> DataFrame:
    """Spread dump lines over the cluster's cores before parsing.

    Parsing is CPU-bound, and a dump stored as one large file or row group
    reads as a single task; see :func:`threadmill.session.spread`.
    """
    return spread(dump)


def fence(df: DataFrame) -> DataFrame:
    """Stop filters on derived columns from being pushed below the parse.

    Catalyst moves a filter such as ``reason IS NULL`` under the projections
    that compute ``reason``, inlining the whole parse into the filter, so the
    line would be parsed twice and the generated code would outgrow the JVM's
    64 KB method limit. A filter on a generated column cannot move below its
    generator, and inlining a one-element array costs nothing.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def accepted(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*columns)


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("dump_file", "line_no", "line", "reason")


def normalize_comments(dump: DataFrame) -> DataFrame:
    """The typed comments table C: one row per accepted line."""
    return accepted(parse_comment_dump(dump), schemas.COMMENT_COLUMNS)


def normalize_posts(dump: DataFrame) -> DataFrame:
    """The typed posts table P: one row per accepted line."""
    return accepted(parse_post_dump(dump), schemas.POST_COLUMNS)


def reject_malformed_comments(dump: DataFrame) -> DataFrame:
    return rejected(parse_comment_dump(dump))


def reject_malformed_posts(dump: DataFrame) -> DataFrame:
    return rejected(parse_post_dump(dump))


def reject_reason_counts(comment_dump: DataFrame, post_dump: DataFrame) -> DataFrame:
    """Rejected lines per kind, dump file and reason, with the file's total line count.

    One aggregation per dump table: each file's rejects per reason and its
    total lines come out of the same grouping, so each dump is parsed once.
    """

    def per_file(parsed: DataFrame, kind: str) -> DataFrame:
        by_reason = parsed.groupBy("dump_file", "reason").agg(F.count(F.lit(1)).alias("lines"))
        # One row per file and reason: a window over that small table gives the
        # file's total without a second pass over the dump.
        total = F.sum("lines").over(Window.partitionBy("dump_file"))
        return (
            by_reason.select("dump_file", "reason", "lines", total.alias("total_lines"))
            .where(F.col("reason").isNotNull())
            .select(F.lit(kind).alias("kind"), "dump_file", "reason", "lines", "total_lines")
        )

    comments = per_file(parse_comment_dump(comment_dump).select("dump_file", "reason"), "comments")
    posts = per_file(parse_post_dump(post_dump).select("dump_file", "reason"), "posts")
    return comments.unionByName(posts)
