"""Spark session setup and reliable checkpointing, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs repeat the same steps, and cached generated code keeps its JIT optimisations.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Invoice lines compress well enough that a 1 MB split justifies its own task.
    "spark.sql.files.openCostInBytes": "1m",
    # Let a task hold a few years of daily sketches without falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
}

# Shuffle data is several times larger than the source Parquet files.
INPUT_BYTES_PER_PARTITION = 64 * 1024**2
MAX_SHUFFLE_PARTITIONS = 50_000

# An aggregation on near-unique keys uses up to 1 KB of task memory per invoice line.
TASK_LINES = 500_000

# Approximate size of TASK_LINES rows in Parquet and in a shuffle, respectively.
_TASK_BYTE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 8 * 1024**2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 1024**2,
}

MAX_CONCURRENT_STEPS = 10

_shared_folder_lock = Lock()


def start_session(
    local_cores: int | None = None, local_memory: str = "4g"
) -> SparkSession:
    """Start a session in local mode if ``local_cores`` is set, or on the spark-submit master."""
    builder = SparkSession.builder.appName("repeatbuyer").config(map=SESSION_SETTINGS)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.driver.memory", local_memory)
            .config(SHUFFLE_PARTITIONS_KEY, local_cores)
            .config("spark.ui.showConsoleProgress", "false")
        )
    return builder.getOrCreate()


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured.

    Adaptive query execution coalesces small partitions, but never splits those of an aggregation.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        n_partitions = min(
            input_bytes // INPUT_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
        )
        spark.conf.set(
            SHUFFLE_PARTITIONS_KEY,
            max(n_partitions, 2 * spark.sparkContext.defaultParallelism),
        )


def compute_task_limits(spark: SparkSession, n_lines: int) -> dict[str, int]:
    """Return the config overrides that limit each task to about ``TASK_LINES`` rows.

    Larger inputs then increase the task count rather than the task size. Existing settings that
    are stricter are preserved.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = {
        key: n
        for key, n in _TASK_BYTE_LIMITS.items()
        if parse_bytes(spark.conf.get(key)) > n
    }
    n_partitions = min(n_lines // TASK_LINES + 1, MAX_SHUFFLE_PARTITIONS)
    if n_partitions > int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)):
        limits[SHUFFLE_PARTITIONS_KEY] = n_partitions
    return limits


@contextmanager
def configured(spark: SparkSession, changes: Mapping[str, str | int]) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_task_size(lines: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager applying ``compute_task_limits``. Triggers a count of ``lines``."""
    return configured(
        lines.sparkSession, compute_task_limits(lines.sparkSession, lines.count())
    )


def limit_rows_per_file(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits each output file to ``TASK_LINES`` rows.

    A row group cannot be split across tasks, so small splits alone do not bound a scan task's
    input. An existing stricter limit is preserved.
    """
    conf_key = "spark.sql.files.maxRecordsPerFile"
    has_stricter_limit = 0 < int(spark.conf.get(conf_key)) < TASK_LINES
    return configured(spark, {} if has_stricter_limit else {conf_key: TASK_LINES})


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _shared_folder_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir and (
            current_dir is None
            or urlparse(configured_dir).path.strip("./") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="repeatbuyer-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so it can be reused without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in submission order.

    This lets one step use executors that another leaves idle at the end of a stage. If a step
    fails, its exception is raised after the others have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
