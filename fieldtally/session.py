"""Spark session setup, the shared work folder, and helpers for materialization, partitioning and concurrency."""

from __future__ import annotations

import posixpath
import re
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fieldtally.sources.folders import Folder

K = TypeVar("K")
T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8

_TARGET_BYTES_PER_CORE = 32 * 1024 * 1024
# Plan operators that can produce unbounded output from a single row. Excludes `inline` over an explicit `array(...)`.
_EXPANDING_OPERATOR_PATTERN = re.compile(
    r"Generate (?!inline\(array\()|EvalPython|InArrow|InPandas"
)
_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Duplicate map keys, e.g. from a record with both `Age` and `age`, must not fail a load.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # The JVM does not JIT-compile larger methods, so on wide forms they are slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A stream runs the same few hundred stages for every micro-batch. They should be compiled only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression dominates the time it takes to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("fieldtally").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors and use it for checkpoints. Only local sessions may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir() or ""
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="fieldtally-")
    if posixpath.normpath(urlparse(folder).path) not in checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def new_work_folder_path(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/fieldtally-{uuid.uuid4().hex}"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer eliminate joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder, so that the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(
    df: DataFrame, options: Mapping[str, str | int] | None = None
) -> DataFrame:
    """Materialize `df` as Parquet, which enables column pruning and gives the optimizer accurate size statistics.

    Use this in loops: a checkpoint retains its plan's size estimate, which every join multiplies until the number
    itself is too large to handle. The output folder is deleted when the application exits.
    """
    folder = new_work_folder_path(df.sparkSession)
    df.write.options(**(options or {})).parquet(folder)
    Folder(df.sparkSession, folder).delete_on_exit()
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, derived from file sizes without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_smaller_than(df: DataFrame, threshold_bytes: int) -> bool:
    """Return whether file sizes alone show that `df` is smaller than `threshold_bytes` on storage.

    The optimizer's estimate ignores data added by an `explode` or a decoder, and checkpoints inherit that error.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    if estimate_size_bytes(df) >= threshold_bytes or _EXPANDING_OPERATOR_PATTERN.search(
        plan.toString()
    ):
        return False
    leaves = plan.collectLeaves()
    rdds = (
        leaf.rdd()
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRDD"
    )
    paths = (rdd.getCheckpointFile() for rdd in rdds)
    checkpoints = (
        Folder(df.sparkSession, path.get()) for path in paths if path.isDefined()
    )
    return sum(folder.size_of("") for folder in checkpoints) < threshold_bytes


def repartition_small_scan(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a scan across all cores when it is small on disk but expensive to decode.

    Streams and scans that are already large enough to use all cores are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or estimate_size_bytes(df) >= num_cores * _TARGET_BYTES_PER_CORE:
        return df
    return df.repartition(num_cores, partition_key)


def run_concurrently(
    spark: SparkSession, steps: Mapping[K, Callable[[], T]]
) -> dict[K, T]:
    """Run independent steps concurrently, so that one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}
