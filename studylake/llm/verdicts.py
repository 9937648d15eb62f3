"""Join an operator's per-row results back to its input, avoiding a text shuffle where possible.

Rows are keyed by `doc_id` and text hash, so one row's result never affects a different row with a
duplicate or null id. Results within the size limit are broadcast. Above it both sides are shuffled,
and adaptive query execution splits partitions skewed by heavily duplicated rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from studylake.llm.tasks import select_id_and_text
from studylake.operators import skew

ROW_KEY = ["doc_id", "text_hash"]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's `doc_id`, `text` and `text_hash`."""
    return select_id_and_text(docs).select("*", _text_hash())


def join_row_results(
    docs: DataFrame, results: DataFrame, n_entries: int, how: str
) -> DataFrame:
    """Join `docs`, packed into a `row` struct, to the materialized `results` on `ROW_KEY`.

    `n_entries` is the row count of `results`, or the total element count if its rows hold arrays.
    """
    keyed_docs = docs.select(
        col("doc_id").cast("long"), _text_hash(), struct("*").alias("row")
    )
    hinted = (
        broadcast(results)
        if n_entries <= skew.BROADCAST_ROWS
        else results.hint("merge")
    )
    return skew.null_safe_join(keyed_docs, hinted, ROW_KEY, how)


def exclude_rows(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join `docs` against the materialized `excluded_keys`, keeping all columns."""
    return join_row_results(
        docs, excluded_keys, excluded_keys.count(), "left_anti"
    ).select("row.*")


def select_distinct_rows(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one full row of `docs` for each key in the materialized `selected_keys`."""
    if not (n_keys := selected_keys.count()):
        return docs.limit(0)
    matched = join_row_results(docs, selected_keys, n_keys, "left_semi")
    return matched.dropDuplicates(ROW_KEY).select("row.*")


def _text_hash() -> Column:
    return xxhash64(col("text").cast("string")).alias("text_hash")
