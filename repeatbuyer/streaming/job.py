"""Base class and helpers for streaming jobs: reading input, startup and restart recovery."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, unix_micros
from pyspark.sql.streaming import StreamingQuery

from repeatbuyer.session import SHUFFLE_PARTITIONS_KEY, configured, compute_task_limits
from repeatbuyer.settings import DEFAULTS, Settings
from repeatbuyer.sources.batch_tables import AppendTable, MergedTable
from repeatbuyer.sources.folders import escape_glob
from repeatbuyer.sources.tables import read_table

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_stream_start_lock = Lock()


def read_table_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream of its existing files and any added later.

    The table must exist. It may be an empty folder; otherwise it must have all declared columns.
    """
    try:
        read_table(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a folder. Empty braces make it a glob, which can match a single file.
    return reader.parquet(escape_glob(path.rstrip("/")) + "{}")


def count_rows(spark: SparkSession, path: str, schema: str) -> int:
    """Count the rows currently in a ``read_table_stream`` source table, for sizing a job."""
    return spark.read.schema(schema).parquet(escape_glob(path)).count()


def batch_timestamp() -> Column:
    """Return the micro-batch's planning time in microseconds, which identifies the batch.

    Spark logs it with the batch's offsets, so it is stable on replay. A key whose minimum and
    maximum timestamps are equal is new in this batch. Unlike ``dropDuplicates``, finding new keys
    this way aggregates duplicates before the shuffle, so a hot key cannot overload a task.
    """
    return unix_micros(current_timestamp())


class StreamJob(ABC):
    """A streaming job that updates the tables in ``folder`` with exactly-once semantics.

    The checkpoint is stored in the same folder. Spark replays an interrupted micro-batch with the
    same ID and rows, and each table skips IDs it has already committed. A job with several tables
    commits ``last_table`` last, so the others can be computed from its pre-batch state.

    There is no watermark, so late data is never dropped. State therefore grows with the history
    and is kept off-heap in RocksDB, unless the session configures another state store provider.
    """

    last_table: AppendTable | MergedTable

    # Spark opens one state store per shuffle partition. Jobs with small state can request fewer.
    state_partitions: int | None = None

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.settings = settings

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Define the streaming transformations. New and updated rows are passed to ``apply``."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the tables. Stateful jobs must evaluate ``batch_df`` once."""

    def read(self) -> DataFrame:
        """Read the job's current stored result."""
        return self.last_table.read()

    def start(
        self, stream: DataFrame, every: str | None = None, n_rows: int = 0
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``5 minutes``) or ``availableNow``.

        Shuffles are sized for a history of ``n_rows``. The number of state partitions is fixed at
        the first start.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._handle)
        )
        with _override_stream_settings(
            stream.sparkSession, self.state_partitions, n_rows
        ):
            return writer.start()

    def follow(
        self, stream: DataFrame, every: str | None = None, n_rows: int = 0
    ) -> None:
        """Start the job and await termination, reading each batch's files in small tasks.

        Spark splits input files using the original session's config, not the stream's copy.
        """
        with configured(
            stream.sparkSession, compute_task_limits(stream.sparkSession, 0)
        ):
            self.start(stream, every, n_rows).awaitTermination()

    def catch_up(self, stream: DataFrame, n_rows: int = 0) -> DataFrame:
        """Process all pending input, then stop and return the result."""
        self.follow(stream, n_rows=n_rows)
        return self.read()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.last_table.has(batch_id):
            # The batch is already committed, but must be evaluated to advance Spark's state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.apply(batch_df, batch_id)


@contextmanager
def _override_stream_settings(
    spark: SparkSession, state_partitions: int | None, n_rows: int
) -> Iterator[None]:
    """Temporarily override the session config so that a stream copies it at startup."""
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        # Spark opens one state store per shuffle partition, which would be 200 by default.
        SHUFFLE_PARTITIONS_KEY: spark.sparkContext.defaultParallelism,
        # Spark would otherwise launch one listing task per file in a batch.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": (
            spark.sparkContext.defaultParallelism
        ),
    }
    with _stream_start_lock:
        default_conf = {
            key: value
            for key, value in defaults.items()
            if not spark.conf.get(key, None)
        }
        job_conf = (
            {SHUFFLE_PARTITIONS_KEY: state_partitions} if state_partitions else {}
        )
        with configured(spark, default_conf), configured(
            spark, compute_task_limits(spark, n_rows) | job_conf
        ):
            yield
