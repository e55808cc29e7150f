"""Session helpers: building a session, materialising intermediates, output folders."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "cellarlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution on and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` where a local session has none.

    On a cluster, a folder must be named: a default one could lie on the disk of a single machine.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an intermediate that several outputs reuse.

    The rows are written as a reliable checkpoint into the session's
    checkpoint folder, so the frame survives executor loss and later plans
    start from the stored rows instead of repeating (and re-analysing) the
    whole lineage. When a local session names no checkpoint folder, one is set
    under the warehouse folder.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark, output_root(spark) + "/_checkpoints")
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession, override: str | None = None) -> str:
    """Folder under which refresh jobs store their tables.

    Defaults to the session's warehouse folder, which a cluster configures to
    shared storage.
    """
    if override:
        return override.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def path_tag(path: str) -> str:
    """A short stable tag for a source folder or URI, used to key per-source state."""
    whole = path.rstrip("/") if "://" in path else os.path.abspath(path)
    return hashlib.sha1(whole.encode()).hexdigest()[:12]
