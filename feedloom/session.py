"""Session settings and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


#: Bytes of texts or feed documents that a task sends to Python at a time.
BATCH_BYTES = 4 << 20
_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Send at most about ``BATCH_BYTES`` at a time to Python in this session.

    Spark counts only rows unless told otherwise, and ten thousand feed documents with all
    their parsed entries fill a worker's memory. A smaller setting is left as it is.
    """
    if int(spark.conf.get(_BYTES_SETTING).rstrip("bB")) > BATCH_BYTES:
        spark.conf.set(_BYTES_SETTING, str(BATCH_BYTES))


def build_session(master: str = "local[*]", app_name: str = "feedloom",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the operators are tuned for.

    UTC session time, adaptive execution with skew-join splitting, Arrow for the
    few Python steps, and no web UI.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh local
    folder is used and registered as the checkpoint folder. On a cluster an
    unset checkpoint folder is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir must name a folder shared by the cluster")
            base = tempfile.mkdtemp(prefix="feedloom-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return base


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared checkpoint folder."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, to cut its lineage in a loop.

    A checkpoint would keep Spark's estimate of the size, which every join multiplies. After
    about ten rounds that number is so long that planning stands still. A written table has
    its real size, which also lets Spark choose its joins well.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work at least one task per core.

    Meant for a DataFrame that reads a table directly (no shuffle yet). A scan
    makes one task per file block or Parquet row group, so a small table of
    large text rows can land in a single task. When the scan has fewer
    partitions than the default parallelism, the rows are dealt round-robin
    over that many partitions; a large table already has more splits and is
    returned unchanged, with no shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
