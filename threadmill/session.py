"""Session settings the jobs rely on, and where they write.

Jobs write their tables, quarantines and checkpoints under the shared folder
the cluster names in ``spark.checkpoint.dir``, so every executor can read what
another wrote and lineage can be cut with ``DataFrame.checkpoint()``. Each run
writes into a folder of its own and never removes anything.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
READ_PIECES_CONF = "spark.sql.files.minPartitionNum"

# Settings the jobs are planned for: AQE re-plans joins at run time, coalesces
# small shuffle partitions and splits skewed ones (a few communities and texts
# hold a large share of all rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting (a test, a laptop run) gets a fresh
    folder under the system temporary directory, since there the driver and
    the executors share one disk. On a cluster the setting is required.
    """
    sc = spark.sparkContext
    path = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="threadmill-"))
        path = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def stored(df: DataFrame, name: str = "stored") -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    This cuts the lineage like ``checkpoint()``, and the columnar copy lets
    every later read prune columns and push filters into the scan. Texts take a
    third less room with zstd than with Parquet's usual codec.
    """
    path = run_dir(df.sparkSession, name)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spread(df.sparkSession.read.parquet(path))


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def spread(df: DataFrame) -> DataFrame:
    """Spread ``df`` over about twice the cluster's cores.

    Small tables (one file, one row group, or a few files after adaptive
    execution coalesced the partitions that wrote them) read as a few tasks,
    which starves the CPU-heavy steps after them. They are dealt out
    round-robin, which Spark keeps deterministic on retry. A table with a file
    for every core, as any large one has, is not moved: the session only reads
    its files in smaller pieces.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if spark.conf.get(READ_PIECES_CONF, None) is None:
        spark.conf.set(READ_PIECES_CONF, str(2 * cores))
    if df.rdd.getNumPartitions() > 2 * cores or len(df.inputFiles()) >= cores:
        return df
    return df.repartition(2 * cores)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared folder.

    Used for narrow intermediates that are read whole, where a columnar copy
    would buy nothing over Spark's own checkpoint files.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
