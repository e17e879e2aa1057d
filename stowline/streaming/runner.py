"""Read tables as streams and apply their micro-batches to versioned tables exactly once."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from stowline.sources import files, inbox
from stowline.sources.schemas import SCHEMAS
from stowline.sources.scratch import materialize, scratch_scope
from stowline.sources.tables import Tables, table_path
from stowline.sources.written import VersionedTable

_FILE_OPTIONS = {
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    "maxFileAge": "100000d",
    # Split a backlog into checkpointed micro-batches so that progress survives a restart.
    "maxBytesPerTrigger": str(256 * 2**30),
}

# Aggregation state never expires, so keep it off-heap and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_UNLOAD_STATE_KEY = "spark.sql.streaming.stateStore.unloadOnCommit"


def read_table_streams(spark: SparkSession, data_dir: str) -> Tables:
    """Read the tables in ``data_dir`` as streams; files added to a table become its new rows."""

    def read_stream(name: str) -> DataFrame:
        fs, hadoop_path = files.resolve_hadoop_path(spark, table_path(data_dir, name))
        # The file source requires a directory or glob, so match a single-file table with a glob.
        pattern = f"{{{name}}}" if fs.isFile(hadoop_path) else name
        reader = spark.readStream.schema(SCHEMAS[name]).options(**_FILE_OPTIONS)
        return reader.parquet(table_path(files.escape_glob(data_dir), pattern))

    return Tables(spark, read_stream)


def read_file_stream(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Read an inbox directory as a stream, which omits the files in ``inbox.overlooked_files``."""
    reader = spark.readStream.format("binaryFile").schema(inbox.BINARY_FILE_SCHEMA)
    reader = reader.options(**inbox.FOLDER_OPTIONS, **_FILE_OPTIONS)
    return inbox.from_binary_files(reader.load(files.escape_glob(inbox_dir)), inbox_dir)


@dataclass(frozen=True)
class StreamRun:
    """Runs a streaming query with a given checkpoint location and trigger.

    Without ``poll``, the query stops once all available input is processed. With an interval such
    as ``"1 minute"``, it keeps running. Either way, the next run resumes from the checkpoint.
    ``state_partitions`` is fixed by the first run; it defaults to the session's shuffle partitions.
    """

    checkpoint_dir: str
    poll: str | None = None
    state_partitions: int | None = None

    def for_each_batch(
        self,
        stream_df: DataFrame,
        target: VersionedTable,
        process_batch: Callable[[DataFrame, str], object],
        on_poll: Callable[[], object] | None = None,
    ) -> None:
        """Call ``process_batch(batch_df, tag)``, which must commit to ``target`` with that tag.

        Spark replays the last batch after a restart; it is skipped if its tag is already committed.
        ``on_poll`` is called at startup and at each interval, whether or not there are new rows. It
        may also write to ``target``, because a lock serializes it with batch processing.
        """
        spark = stream_df.sparkSession
        lock = threading.Lock()

        @contextmanager
        def lock_target() -> Iterator[None]:
            with lock, scratch_scope(spark):
                target.refresh()
                yield

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            with lock_target():
                if (
                    not target.holds(tag := _batch_tag(spark, batch_id))
                    and not batch_df.isEmpty()
                ):
                    process_batch(batch_df, tag)

        def run_poll_callback() -> None:
            if on_poll:
                with lock_target():
                    on_poll()

        run_poll_callback()
        poll_seconds = _interval_seconds(spark, self.poll) if self.poll else None
        with self._running(stream_df, "append", handle_batch, {}) as query:
            while query.awaitTermination(poll_seconds) is False:
                run_poll_callback()

    def upserting_totals(
        self,
        totals_df: DataFrame,
        target: VersionedTable,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> AbstractContextManager[StreamingQuery]:
        """Return a context manager that runs ``upsert_totals`` in the background until it exits."""
        spark = totals_df.sparkSession

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                updates_df = (
                    transform(materialize(batch_df, "totals", spark))
                    if transform
                    else batch_df
                )
                target.refresh().upsert(updates_df, _batch_tag(spark, batch_id))

        return self._running(
            totals_df, "update", handle_batch, self._state_settings(spark)
        )

    def upsert_totals(
        self,
        totals_df: DataFrame,
        target: VersionedTable,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert the updated rows of a streaming aggregation, applying ``transform`` first if given.

        A replayed batch must run to restore its state; upserting the same rows again is idempotent.
        """
        with self.upserting_totals(totals_df, target, transform) as query:
            query.awaitTermination()

    def _state_settings(self, spark: SparkSession) -> dict[str, str]:
        # Unload state in availableNow runs, which would otherwise leave stores open on executors.
        defaults = {
            **_STATE_SETTINGS,
            _UNLOAD_STATE_KEY: "false" if self.poll else "true",
        }
        settings = {key: spark.conf.get(key, value) for key, value in defaults.items()}
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings

    @contextmanager
    def _running(
        self,
        stream_df: DataFrame,
        output_mode: str,
        handle_batch: Callable[[DataFrame, int], None],
        settings: Mapping[str, str],
    ) -> Iterator[StreamingQuery]:
        trigger = {"processingTime": self.poll} if self.poll else {"availableNow": True}
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(handle_batch)
        )
        with _temporary_conf(stream_df.sparkSession, settings):
            query = writer.start(checkpointLocation=self.checkpoint_dir)
        try:
            yield query
        finally:
            query.stop()


def _interval_seconds(spark: SparkSession, interval: str) -> float:
    epoch_plus_interval = timestamp_seconds(lit(0)) + lit(interval).cast("interval")
    return max(
        spark.range(1).select(epoch_plus_interval.cast("double")).first()[0], 0.001
    )


def _batch_tag(spark: SparkSession, batch_id: int) -> str:
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override Spark settings within the block. A streaming query copies them when it starts."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
