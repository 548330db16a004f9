"""Session helpers shared by the command-line jobs and the tests."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: exact decimal arithmetic needs ANSI mode,
# adaptive execution re-plans joins and skewed partitions at run time.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # The JVM's own case mapping is the full, locale-independent Unicode
    # mapping too, and several times faster than the ICU one on long texts.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(app_name: str = "ledgerlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it, so the
    files survive the loss of any executor. The setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def fresh_subdir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the checkpoint root with the SparkContext for ``DataFrame.checkpoint``."""
    root = checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir(root)
    return root
