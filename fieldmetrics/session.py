"""Spark session configuration and shared utilities for scratch space, checkpoints and broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_BROADCAST_BYTES = 8 * 1024 * 1024
MAX_BROADCAST_ROWS = 500_000
CONCURRENT_JOBS = 6
# Glob pattern matching scratch directory names.
SCRATCH_FOLDER_GLOB = "*_" + "[0-9a-f]" * 32


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which affect performance but not results."""
    builder = SparkSession.builder.appName("fieldmetrics").config(
        map={**SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session falls back to a temporary folder: on a cluster it would be lost with its machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="fieldmetrics-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path under the shared root."""
    return f"{get_shared_root(spark).rstrip('/')}/{purpose}_{uuid.uuid4().hex}"


def materialise(frame: DataFrame) -> DataFrame:
    """Materialise ``frame`` as a reliable checkpoint, which survives executor loss."""
    get_shared_root(frame.sparkSession)
    return frame.checkpoint()


def materialise_table(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``frame`` as Parquet under the shared root so that downstream reads benefit from column pruning."""
    path = new_scratch_path(frame.sparkSession, purpose)
    frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def measure_size_bytes(frame: DataFrame) -> int:
    """Scan ``frame`` to approximate its in-memory size, counting 8 bytes per value plus its length as a string."""
    row_bytes = 8 * len(frame.columns) + octet_length(struct("*").cast("string"))
    return frame.agg(F.sum(row_bytes)).first()[0] or 0


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a job."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_auto_broadcast(frame: DataFrame) -> bool:
    """Return whether the estimated size of ``frame`` is within the session's auto-broadcast join threshold."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(frame) <= threshold


def broadcast_if_small(frame: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if ``row_count`` (or the size estimate, if omitted) is within the limit."""
    is_small = (
        estimate_size_bytes(frame) <= MAX_BROADCAST_BYTES
        if row_count is None
        else row_count <= MAX_BROADCAST_ROWS
    )
    return broadcast(frame) if is_small else frame


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Checkpoint an aggregate and broadcast it if small, so that joining it back to its source rows needs no shuffle."""
    lookup_df = materialise(lookup_df)
    return (
        broadcast(lookup_df)
        if measure_size_bytes(lookup_df) <= MAX_BROADCAST_BYTES
        else lookup_df
    )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> list:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
