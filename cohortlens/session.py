"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "cohortlens.output.dir"
CSV_CONF = "cohortlens.output.csv"


def local_session(cores: int | str = "*", shuffle_partitions: int | None = None,
                  app_name: str = "cohortlens", checkpoint_dir: str | None = None) -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs expect.

    Adaptive execution stays on so that shuffle partitions are coalesced
    and skewed joins are split at run time; the web UI stays off.
    """
    parts = shuffle_partitions or (os.cpu_count() if cores == "*" else int(cores))
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def cluster_settings(input_bytes: int, total_cores: int,
                     partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Spark settings for a cluster run over about ``input_bytes`` of input
    with ``total_cores`` executor cores, to pass to ``spark-submit --conf`` or
    ``SparkSession.builder.config``.

    Scan splits and shuffle partitions aim at ``partition_bytes`` each, so a
    task's share fits in executor memory whatever the data size. The initial
    shuffle partition count is high enough for the largest stage (at least
    twice the cores); adaptive execution coalesces the small shuffles of the
    group results and splits skewed join partitions. The broadcast threshold
    stays at Spark's default: explicit broadcasts are size-checked by the
    library itself.
    """
    partitions = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder that jobs use for checkpoints and outputs.

    It is the session's ``spark.checkpoint.dir`` (or a checkpoint folder set on
    the SparkContext). On a cluster one of them must be set: a machine-local
    folder would be lost with its executor. A local session without either
    gets a fresh temporary folder as its checkpoint folder.
    """
    sc = spark.sparkContext
    value = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if value:
        if sc._jsc.sc().getCheckpointDir().isEmpty():
            sc.setCheckpointDir(value)
        return value.rstrip("/")
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlens-"))
    return sc._jsc.sc().getCheckpointDir().get().rstrip("/")


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """Root folder of published tables: ``out_dir``, else the session setting
    ``cohortlens.output.dir``, else ``published`` in the shared work folder."""
    if out_dir:
        return out_dir.rstrip("/")
    configured = spark.conf.get(OUTPUT_CONF, None)
    return configured.rstrip("/") if configured else f"{work_dir(spark)}/published"


def input_tag(data_dir: str) -> str:
    """Short name of an input folder, for outputs that belong to it. For a path with
    a scheme it doesn't depend on where the program runs."""
    place = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    return hashlib.sha1(place.encode()).hexdigest()[:12]


def csv_copies(spark: SparkSession) -> bool:
    """Whether jobs also publish each table as CSV (session setting
    ``cohortlens.output.csv``, off by default)."""
    return str(spark.conf.get(CSV_CONF, "false")).lower() in ("true", "1", "yes")
