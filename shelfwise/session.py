"""Session helpers: building a session and finding a shared work folder.

Jobs that must write tables (processed zone, warehouse, marts, quarantine
tables, streaming checkpoints) put them under the session's checkpoint folder,
which on a cluster names shared storage.  The folder is read from the session
(``SparkContext.getCheckpointDir()`` or ``spark.checkpoint.dir``); it is never
invented here, so a job cannot silently write to one machine's local disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

TABLES_SETTING = "spark.shelfwise.tables.dir"


def build_session(master: str = "local[*]", app_name: str = "shelfwise",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on: it coalesces small shuffle partitions,
    splits skewed join partitions (one book holds a large share of reviews)
    and turns a join into a broadcast only when the runtime size is small.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Commit task output straight into the target folder (one rename fewer
        # per file).  Safe here: readers only trust folders whose _SUCCESS
        # marker the job commit writes last.
        .config("spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version", "2")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Raises when the session has none: jobs that write must not fall back to a
    machine-local temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage "
        "(or call SparkContext.setCheckpointDir) before running jobs that write")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/shelfwise/{job}-{uuid.uuid4().hex[:12]}"


def tables_root(spark: SparkSession, job: str) -> str:
    """The folder that holds the tables ``job`` publishes.

    ``spark.shelfwise.tables.dir`` names one lasting folder, where a rerun
    replaces what earlier runs wrote.  Without it every run gets its own.
    """
    lasting = spark.conf.get(TABLES_SETTING, None)
    return lasting.rstrip("/") if lasting else run_dir(spark, job)


def source_table(spark: SparkSession, source_dir: str, name: str):
    """Read one landed table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
