"""The export job: merge examples, convert their text, split and write.

Inputs are comment tables (positives and sampled negatives) united by column
name. Optionally every member of a near-duplicate pair (on the unconverted
text) is dropped first. The text is converted from Markdown, each row gets a
split, and the dataset is written as one JSON-lines folder per split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.markup import convert_text
from threadmill.operators import neardup, sampling
from threadmill.sources import sinks
from threadmill.sources.exported import union_exported_inputs


def export_dataset(
    inputs: list[DataFrame],
    out_dir: str | None = None,
    text_mode: str = "plain",
    classify: str = "document",
    temporal: bool = False,
    deduplicate: bool = False,
    max_distance: float = neardup.EXPORT_MAX_DISTANCE,
    seed: int = sampling.SPLIT_SEED,
) -> DataFrame:
    """The labelled dataset ``(text, spoiler, permalink, created, split)``.

    ``temporal`` splits by creation time (earliest 70% train, next 10% dev,
    last 20% test, ties to the earlier split) instead of by seeded hash
    (weights 0.7, 0.1, 0.2). With ``out_dir`` the splits are written to
    ``<out_dir>/dataset/split=<name>`` and the result is read back from there.
    """
    united = union_exported_inputs(inputs)
    if deduplicate:
        links = neardup.near_duplicate_links(united.select("id", "text"), max_distance)
        united = neardup.near_dedup(united, neardup.near_duplicate_ids(links))
    split = sampling.temporal_split(united) if temporal else sampling.random_split(united, seed)
    dataset = split.select(
        convert_text(F.col("text"), text_mode, classify).alias("text"),
        F.col("contains_spoiler").alias("spoiler"),
        "permalink",
        "created",
        "split",
    )
    if out_dir is None:
        return dataset
    path = f"{out_dir}/dataset"
    sinks.write_splits(dataset, path)
    return (
        dataset.sparkSession.read.schema("text string, spoiler boolean, permalink string, created timestamp, split string")
        .option("timestampFormat", sinks.TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .json(path)
    )


def dataset_split_summary(dataset: DataFrame) -> DataFrame:
    """Rows and time range per split and label."""
    return dataset.groupBy("split", "spoiler").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("created").alias("first_created"),
        F.max("created").alias("last_created"),
    )
