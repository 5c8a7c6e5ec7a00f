"""Spark session and work-folder helpers.

Jobs that write tables (the document store, topics, stream sinks and their
checkpoints) place them under the cluster's shared checkpoint folder, read from
the session's ``spark.checkpoint.dir`` setting (or the SparkContext checkpoint
directory). Nothing here falls back to a machine-local temporary folder: a
cluster must name a shared folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every mailsift session wants: UTC for all time arithmetic, AQE for
# runtime re-planning (partition coalescing and skew-join splitting), and the
# RocksDB state store so streaming state can grow beyond executor heap.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def ship_by_value(module_name: str) -> None:
    """Serialize the Python UDFs of ``module_name`` with the function, by value.

    Python UDFs are pickled and run in Python workers on the executors. A
    module registered here travels inside the pickled UDF, so executors do not
    need mailsift installed. (Installing the package on the cluster or passing
    it with ``--py-files`` works as well.)"""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def build_session(app_name: str = "mailsift", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a SparkSession with mailsift's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Change some settings of the session, and set them back at the end."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "mailsift needs a shared work folder: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to a folder every executor can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure RDD/DataFrame ``checkpoint()`` writes into the shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Output folder of ``job`` for one input folder.

    It depends only on the job and the input location: after a restart, in a new
    Spark application too, a job finds its checkpoint and its earlier output. For a
    clean start, name another ``spark.checkpoint.dir``.
    """
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/mailsift/{job}/{digest}"
