"""Session and working-folder helpers.

Jobs that must write (tables, reports, checkpoints) write below a *work root*: the
shared folder the cluster names in ``spark.checkpoint.dir``. When a session has none
(a laptop, a test), one is created with :func:`ensure_checkpoint_dir`; on a cluster the
setting must point at shared storage, never at a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a local one only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="ratelens-checkpoints-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path below the work root, unique to this call."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/ratelens-work/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df``, written as a table below the work root and read back."""
    path = work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def submitted_session(app: str = "ratelens") -> SparkSession:
    """The session of a submitted application, on the master it was submitted to; a local one
    only where no master was given."""
    if SparkSession.getActiveSession() is None and "spark.master" not in dict(SparkConf().getAll()):
        return local_session(app=app)
    return SparkSession.builder.appName(app).getOrCreate()


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ratelens") -> SparkSession:
    """A local session for command-line runs and tests (UI off, adaptive execution on)."""
    spark = (SparkSession.builder.master(f"local[{cores}]").appName(app)
             .config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false")
             .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
             .config("spark.sql.adaptive.enabled", "true")
             .getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark
