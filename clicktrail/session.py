"""Spark session helpers: a tuned local session, the shared checkpoint folder
and fresh output folders below it."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every clicktrail job relies on: UTC wall clock (event dates are UTC),
# adaptive execution for runtime join choice, partition coalescing and skew splits.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "clicktrail", memory: str = "16g") -> SparkSession:
    """A local session configured like the cluster jobs expect (UTC, AQE, no UI)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", memory)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores)))
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It comes from ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a fresh temporary folder; a cluster session must name a
    shared folder, because a machine-local one is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clicktrail-ckpt-"))
    return sc.getCheckpointDir()


#: Names the folder for tables that the running step stores only for itself; Spark keeps it for each thread.
STEP_FOLDER = "clicktrail.step.folder"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint folder for written tables."""
    base = spark.sparkContext.getLocalProperty(STEP_FOLDER) or f"{checkpoint_dir(spark).rstrip('/')}/clicktrail"
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def own_tables(spark: SparkSession, name: str) -> Iterator[str]:
    """Remove the tables that a step stores for itself once the step ends, also if it fails.

    All folders of :func:`fresh_dir` made inside the block lie in the new folder
    that it gives, and go with it. What the step leaves behind must be written
    elsewhere inside the block: a DataFrame may still read the removed tables.
    """
    folder = fresh_dir(spark, name)
    outer = spark.sparkContext.getLocalProperty(STEP_FOLDER)
    spark.sparkContext.setLocalProperty(STEP_FOLDER, folder)
    try:
        yield folder
    finally:
        spark.sparkContext.setLocalProperty(STEP_FOLDER, outer)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """The rows written as a Parquet table in a fresh folder and read back.

    Jobs that use the same rows several times read the table instead of
    computing them again, and a lost executor costs at most one scan of it.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
