"""Run a stream in micro-batches and deduplicate rows across batches."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from studylake.operators.skew import anti_join_history
from studylake.sources.scratch import materialize, scratch_scope
from studylake.sources.tables import CommitTable

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def process_available(
    stream_df: DataFrame,
    job_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Run `process_batch` on all data that has arrived since the checkpoint in `job_dir`."""

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    with _use_rocksdb_state_store(stream_df.sparkSession):
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_in_scratch_scope)
            .option("checkpointLocation", f"{job_dir}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_batch(
    history_table: CommitTable, batch_df: DataFrame, keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Append the batch's distinct rows with unseen keys to `history_table` and return them.

    Streaming `dropDuplicates` would send every duplicate of a row to one task; this deduplicates
    map-side, before the shuffle. It is idempotent: a replayed batch returns its original result.
    """
    if batch_id not in history_table.commits():
        distinct_df = materialize(
            batch_df.select(*history_table.schema.fieldNames()).distinct(), "batch"
        )
        history_table.append(
            anti_join_history(distinct_df, history_table.read(), keys), batch_id
        )
    return history_table.read([batch_id])


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless a provider is set.

    The default provider keeps all state on the executor heap, and state here never expires.
    """
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
