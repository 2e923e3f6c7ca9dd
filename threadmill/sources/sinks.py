"""Writers for the jobs' outputs: JSON lines, CSV, the monthly matrix, splits.

Every writer refuses to overwrite (``errorifexists``): callers pass a path of
their own for each run. Timestamps are written with an explicit UTC offset and
month columns as ISO dates, so a file reads the same in any session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadmill.functions.times import iso_date

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON lines, NULL fields omitted, timestamps in UTC."""
    (
        df.write.mode(mode)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .option("ignoreNullFields", "true")
        .json(path)
    )


def read_json(spark, paths, schema: T.StructType) -> DataFrame:
    """JSON lines read with a fixed schema, the inverse of :func:`write_json`.

    Columns absent from every file still exist (all NULL), and no type is
    inferred, so a timestamp comes back as a timestamp.
    """
    return (
        spark.read.schema(schema)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .option("mode", "PERMISSIVE")
        .json(paths)
    )


def _text_times(df: DataFrame) -> DataFrame:
    """Timestamp columns as ISO dates, for text sinks."""
    return df.select(
        *[
            iso_date(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """CSV, without a header unless asked; timestamps as ``YYYY-MM-DD``."""
    _text_times(df).write.mode("errorifexists").option("header", header).csv(path)


def write_matrix_csv(lines: DataFrame, path: str) -> None:
    """The month-by-community matrix: a header line, then one line per month.

    The matrix has one row per month, a few hundred at most, so it is written
    as a single ordered file.
    """
    lines.coalesce(1).sortWithinPartitions("line").drop("line").write.mode("errorifexists").csv(path)


def write_splits(dataset: DataFrame, path: str, column: str = "split") -> None:
    """One JSON-lines folder per split value (``<path>/split=train`` and so on)."""
    dataset.write.mode("errorifexists").partitionBy(column).option(
        "timestampFormat", TIMESTAMP_FORMAT
    ).option("timeZone", "UTC").json(path)
