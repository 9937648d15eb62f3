"""Buffering for pages that arrive before their run record."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from studylake.ingest.pages import PAGE_KEY
from studylake.operators.skew import broadcast_if_small
from studylake.sources.scratch import materialize, scratch_scope
from studylake.sources.tables import CommitTable
from studylake.streaming.runner import deduplicate_batch


class PendingPageBuffer:
    """Persistent buffer for pages from unknown runs, since the stream will not redeliver them."""

    def __init__(self, spark: SparkSession, stream_dir: str, schema: StructType | str):
        self._parked = CommitTable(spark, f"{stream_dir}/early_pages", schema)
        self._handled = CommitTable(
            spark, f"{stream_dir}/handled_pages", "run_id bigint, page_no int"
        )

    def park(self, batch_df: DataFrame, runs_df: DataFrame, batch_id: int) -> None:
        """Buffer the pages in a micro-batch that have no matching run in `runs_df`."""
        unmatched_df = batch_df.join(
            broadcast_if_small(runs_df.select("run_id")), "run_id", "left_anti"
        )
        deduplicate_batch(self._parked, unmatched_df, PAGE_KEY, batch_id)

    def catch_up(
        self, runs_df: DataFrame, handler: Callable[[DataFrame], None]
    ) -> None:
        """Pass buffered pages whose runs now exist to `handler`. A crash may cause redelivery."""
        if not self._parked.commits():
            return
        with scratch_scope(runs_df.sparkSession):
            commit_id = self._handled.next_commit()
            pending_df = self._parked.read().join(
                self._handled.read(), list(PAGE_KEY), "left_anti"
            )
            run_ids_df = broadcast_if_small(runs_df.select("run_id"))
            ready_df = materialize(
                pending_df.join(run_ids_df, "run_id", "left_semi"), "due"
            )
            if not ready_df.isEmpty():
                handler(ready_df)
                self._handled.append(ready_df, commit_id)
