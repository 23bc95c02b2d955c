"""Session construction and the shared folder used for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit every job in this package: adaptive execution re-plans
# joins and partition counts from runtime sizes and splits skewed join
# partitions; UTC keeps timestamp parsing independent of the host zone; the
# RocksDB state store keeps large streaming state (seen order ids) off the heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Delete reliable checkpoint files once the checkpointed data is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "tabula", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Only when the session names none
    (a bare local session) a folder beside the warehouse is set, so that
    ``DataFrame.checkpoint()`` works as well.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = _context_checkpoint_dir(spark)
    if current:
        return current.rstrip("/")
    if not spark.conf.get("spark.master", "local").startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    folder = f"{warehouse}/_shared"
    spark.conf.set("spark.checkpoint.dir", folder)
    ensure_checkpoint_dir(spark)
    return folder


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a SparkContext (Spark Connect) take the folder from the configuration.
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable by pointing it at the shared folder."""
    if _context_checkpoint_dir(spark):
        return
    try:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")
    except Exception:
        # Spark Connect sessions checkpoint into the configured folder themselves.
        pass


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path for a job's written output inside the shared folder.

    The library version is part of the path, so streaming checkpoints and
    versioned tables written by another version are never resumed.
    """
    from tabula import __version__

    return "/".join([shared_dir(spark), "tabula", __version__, *parts])


def source_key(source: str) -> str:
    """A short stable key for an input location, to keep outputs of different inputs apart."""
    import hashlib

    return hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]


def run_id() -> str:
    """A fresh identifier for output that must not collide with earlier runs."""
    return uuid.uuid4().hex[:12]
