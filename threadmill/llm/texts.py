"""Shared steps of the text operators: batches, folds and labelled samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmill.session import run_dir

BATCH_BYTES = 1 << 20
SAMPLED_CHARS = 1 << 17


def is_held_out(doc_id: Column | str) -> Column:
    """Whether a document belongs to the quarter kept out of all training."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def text_slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of about ``BATCH_BYTES`` of text; a longer text is a piece of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
    first = total = 0
    for i, size in enumerate(sizes):
        if i > first and total + size > BATCH_BYTES:
            yield batch.slice(first, i - first)
            first, total = i, 0
        total += size
    if len(sizes) > first:
        yield batch.slice(first)


def map_texts(
    rows: DataFrame,
    text: str,
    keep: list[str],
    added: str,
    work: Callable[[list[str | None]], list],
) -> DataFrame:
    """The columns ``keep`` of ``rows`` plus the columns ``added`` (a schema string).

    ``work`` gets a list of whole texts and returns one list per added column.
    Only ``keep`` and ``text`` reach Python, so other columns may have any name.
    """
    narrow = rows.select(*[F.col(c) for c in dict.fromkeys([*keep, text])])
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in narrow.select(*keep).schema]
    fields = ", ".join([*kept, added])
    target = to_arrow_schema(StructType.fromDDL(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                columns = [part.column(c) for c in keep] + list(work(part.column(text).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, target)],
                    schema=target,
                )

    return narrow.mapInArrow(run, fields)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows: int | dict[int, int], longest: int = SAMPLED_CHARS
) -> list[tuple[str, int | str]]:
    """Texts and labels from the training folds: up to ``rows`` of each label value, or
    ``rows[value]`` of each that it names.

    Rows are chosen by a hash of the id, so the sample is spread over the whole
    table and is the same on every run. Null labels, ids and texts are left out,
    and texts of more than ``longest`` characters, which bounds the driver's memory.
    """
    usable = labels.select("doc_id", label).where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    most = rows if isinstance(rows, int) else max(rows.values())
    usable = usable.where(~is_held_out("doc_id")).withColumn("_range", F.shiftright(F.xxhash64("doc_id"), 48))
    # Counts over ranges of the hash tell up to which range a label's rows are needed, so that
    # only those, not all rows of a common label, are put in order together.
    sizes = usable.groupBy(label, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).where(F.col("_before") < most)
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.join(ranges.select(label, "_range"), [label, "_range"], "left_semi").drop("_range")
    chosen = chosen.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= most)
    if isinstance(rows, dict):
        fits = [(F.col(label) == value) & (F.col("_place") <= most) for value, most in rows.items()]
        chosen = chosen.where(reduce(Column.__or__, fits))
    chosen = chosen.drop("_place")
    # At most ``rows`` rows of two values per label, so the broadcast is bounded.
    texts = docs.select("doc_id", "text").where(F.length("text") <= longest)
    found = texts.join(F.broadcast(chosen), "doc_id")
    return sorted(((r["text"], r[label]) for r in found.select("text", label).collect()), key=lambda r: (r[0], r[1]))


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` stored once in the cluster's shared folder and read back.

    Later steps then read the same rows however often they, or a lost
    executor's tasks, run.
    """
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
