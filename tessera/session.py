"""Session helpers: a local session for command-line use and the shared work folder of a job."""

from __future__ import annotations

import os
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job expects: UTC times, ANSI on, AQE re-planning and skew handling.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (one row per key, growing with the keys) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


#: Rows that one shuffle partition is planned for, and what a task reads at most. Numbers take many times these
#: bytes once they are sorted or hashed. A partition much larger than the rest is split from SKEWED on.
TASK_ROWS = 1_000_000
TASK_SIZES = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20, "spark.sql.files.maxPartitionBytes": 8 << 20,
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 16 << 20}


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Give the jobs that run in this block more tasks the more ``rows`` they move, so that the memory of one task
    does not grow with the tables. Frames must be stored inside the block; the settings before it return after it."""
    to_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    partitions = "spark.sql.shuffle.partitions"
    before = {name: spark.conf.get(name) for name in [partitions, *TASK_SIZES]}
    try:
        spark.conf.set(partitions, str(max(int(before[partitions]), -(-rows // TASK_ROWS))))
        for name, size in TASK_SIZES.items():
            spark.conf.set(name, str(min(size, to_bytes(before[name]))))
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "tessera") -> SparkSession:
    """A local session for running jobs on one machine (tests, the command line)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", os.environ.get("TESSERA_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor sees; it is read, never invented.
    A local session without the setting gets a fresh folder of its own.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Where registered jobs write their tables: ``tessera.output.dir`` or a folder beside the checkpoints."""
    configured = spark.conf.get("tessera.output.dir", None)
    if configured:
        return configured.rstrip("/")
    root = checkpoint_dir(spark).rstrip("/")
    # Spark puts checkpoints in a per-application subfolder; outputs sit next to it.
    return root + "/tessera-output"


def job_path(spark: SparkSession, *parts: str) -> str:
    """A stable folder for a named job, for state that later runs build on (versioned tables)."""
    return "/".join([output_root(spark), *parts])


def run_path(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a named job: ``<root>/<name>/run-<time>-<id>``. Each run writes
    its outputs there and returns what it wrote, so a rerun replaces the result without deleting
    anything; earlier runs stay until their owner removes them."""
    stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime())
    return "/".join([output_root(spark), name, f"run-{stamp}-{uuid.uuid4().hex[:12]}"])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the job output root (for intermediate tables of one run)."""
    return "/".join([output_root(spark), "scratch", *parts, uuid.uuid4().hex])
