"""Mix sources according to target weights, with an exact word budget per source.

Each source's documents are ordered pseudorandomly by hash. The source is repeated for as many full
epochs as its budget allows, and the last epoch is truncated at the word where the budget runs out.
Neither a source's documents nor the list of sources has to fit in a single task.

Texts are split into words on ASCII whitespace; a null text has no words. A null source is treated
like any other. Every input row is treated as a document, even if its `doc_id` is null or
duplicated.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    spark_partition_id,
    split,
    when,
    xxhash64,
)

from studylake.operators.skew import null_safe_join, look_up
from studylake.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
_POSITION_KEY = ["doc_id", "source", "key"]


def mixing_plan(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of words sampled from each document (`taken`), including repeats.

    `weights` maps sources to weights, and unlisted sources are excluded from the mix. A sequence
    is assigned round-robin to the sources in code point order, nulls last. The total budget is
    `volume` times the corpus word count. Each `target` is capped at `max_epochs` times its
    `source_size`, and the excess is redistributed by weight to the other sources, up to their caps.
    The words sampled from a source equal its rounded target. The other columns are `doc_id`,
    `source`, `size` and a random `key`.
    """
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
    ):
        raise ValueError("Give at least one weight, and none below zero")
    size = _size().alias("size")
    key = _sampling_key(seed).alias("key")
    doc_sizes = materialize(docs.select(_doc_id(), _source(), size, key), "sizes")
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        _with_weights(materialize(sources, "sources"), weights), "weights"
    )
    targets = _allocate_word_budgets(sources, volume, max_epochs)
    ordered = _with_exclusive_prefix_sum(
        doc_sizes, col("size"), ["source"], ["key", "doc_id", "size"], targets
    )
    full_epochs, remainder = _split_budget()
    last_epoch_words = least(greatest(remainder - col("before"), lit(0)), "size")
    sampled_words = (full_epochs * col("size") + last_epoch_words).alias("taken")
    return ordered.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "key"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Apply `mixing_plan`, returning one row per sampled document and `epoch`, with all columns.

    `n_words` is the word count of the output text. At most one text per source is truncated to fit
    the budget. Documents without words are never sampled. Existing `epoch` and `n_words` columns
    are overwritten.

    A row's repeat count follows from its sampling key and its source's cutoff key. This avoids
    shuffling the texts, since only the rows at a cutoff are joined to the plan.
    """
    plan = mixing_plan(docs, weights, volume, max_epochs, seed).filter(col("taken") > 0)
    epochs = _split_budget()[0]
    last_epoch_words = (col("taken") - epochs * col("size")).alias("n_words")
    plan = materialize(
        plan.select(*_POSITION_KEY, "size", epochs.alias("epochs"), last_epoch_words),
        "plan",
    )
    cutoff = F.max(when(col("n_words") > 0, col("key"))).alias("cut")
    cutoffs = materialize(
        plan.groupBy("source").agg(F.max("epochs").alias("epochs"), cutoff), "cuts"
    )
    n_cutoffs = cutoffs.count()

    def join_cutoffs(df: DataFrame) -> DataFrame:
        return look_up(df, cutoffs, n_cutoffs, ["source"], ["key"], "inner")

    # Rename the input columns by position to avoid name collisions.
    input_cols = [f"column_{i}" for i in range(len(docs.columns))]
    keyed = docs.select(_doc_id(), _source(), _sampling_key(seed), _text(), "*")
    keyed = join_cutoffs(keyed.toDF(*_POSITION_KEY, "text", *input_cols))
    allocations = join_cutoffs(plan.filter(col("n_words") > 0).drop("epochs"))
    mixed = _replicate_full_documents(keyed, input_cols).union(
        _select_cutoff_rows(keyed, allocations, input_cols)
    )
    column_map = dict(zip(docs.columns, input_cols)) | {
        name: name for name in ("text", "epoch", "n_words")
    }
    return mixed.select(
        *(col(column).alias(name) for name, column in column_map.items())
    )


def _replicate_full_documents(keyed: DataFrame, input_cols: list[str]) -> DataFrame:
    """Emit each row that has words once per full epoch, and once more if it precedes the cutoff."""
    n_copies = (col("epochs") + when(col("key") < col("cut"), 1).otherwise(0)).cast(
        "int"
    )
    sampled = keyed.filter((n_copies > 0) & _text().rlike(_WORD)).withColumn(
        "n_words", _size()
    )
    epoch = explode(sequence(lit(1), n_copies)).alias("epoch")
    return sampled.select(*input_cols, "text", epoch, "n_words")


def _select_cutoff_rows(
    keyed: DataFrame, allocations: DataFrame, input_cols: list[str]
) -> DataFrame:
    """Return the last-epoch rows at each source's cutoff, truncated to their planned word count."""
    at_cutoff = col("key") == col("cut")
    n_words = col("n_words")
    # Rows with the same ID, source and text share a key, so any one can fill all their allocations.
    rows = materialize(keyed.filter(at_cutoff).dropDuplicates(_POSITION_KEY), "last")
    allocations = materialize(
        allocations.filter(at_cutoff).select(*_POSITION_KEY, "size", n_words), "places"
    )
    truncated = array_join(
        F.slice(split("text", _WORD_END), 1, n_words.cast("int")), ""
    )
    text = when(n_words == col("size"), col("text")).otherwise(truncated).alias("text")
    epoch = (col("epochs") + 1).cast("int").alias("epoch")
    return null_safe_join(allocations, rows, _POSITION_KEY).select(
        *input_cols, text, epoch, n_words
    )


def _split_budget() -> tuple[Column, Column]:
    """Split a source's budget into the number of full epochs and the remaining word count."""
    budget = F.round("target").cast("long")
    source_size = greatest("source_size", lit(1))
    return call_function("div", budget, source_size), budget % source_size


def _size() -> Column:
    return coalesce(regexp_count(_text(), lit(_WORD)), lit(0)).cast("long")


def _doc_id() -> Column:
    return col("doc_id").cast("long")


def _source() -> Column:
    return col("source").cast("string")


def _text() -> Column:
    return col("text").cast("string")


def _sampling_key(seed: int) -> Column:
    return xxhash64(lit(seed), _doc_id(), _source(), _source().isNull(), _text())


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return null_safe_join(sources, weights_df, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    weight_array = array(*(lit(float(weight)) for weight in weights))
    ranked = _with_exclusive_prefix_sum(sources, lit(1), [], ["source"])
    weight = get(weight_array, (col("before") % len(weights)).cast("int"))
    return ranked.select("source", "source_size", weight.alias("weight"))


def _allocate_word_budgets(
    sources: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Allocate words by weighted water-filling, moving capped sources' excess to uncapped ones."""
    cap = (col("source_size") * max_epochs).cast("double")
    scale, n_uncapped = 0.0, None
    while True:
        is_uncapped = (col("weight") > 0) & (col("weight") * scale <= cap)
        stats = sources.agg(
            count_if(is_uncapped).alias("n_open"),
            F.sum(when(is_uncapped, col("weight"))).alias("open_weight"),
            F.sum(when(~is_uncapped & (col("weight") > 0), cap).otherwise(0)).alias(
                "settled"
            ),
            F.sum("source_size").alias("words"),
        ).first()
        if stats.n_open in (0, n_uncapped):
            target = least(cap, col("weight") * scale)
            return sources.select("source", "source_size", target.alias("target"))
        n_uncapped = stats.n_open
        scale = max(scale, (volume * stats.words - stats.settled) / stats.open_weight)


def _with_exclusive_prefix_sum(
    df: DataFrame,
    amount: Column,
    keys: list[str],
    order_by: list[str],
    attributes: DataFrame | None = None,
) -> DataFrame:
    """Add the exclusive running sum of `amount` per key as `before`, and join any `attributes`.

    Range partitioning spreads a large key across partitions. The result is materialized because
    recomputing it would sample different boundaries. Only the partition totals are combined, and
    each partition computes its own running sum.
    """
    sort_cols = [asc_nulls_last(column) for column in order_by]
    partitioned = df.repartitionByRange(*keys, *sort_cols).withColumn(
        "range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")

    def sum_preceding(
        value: Column, partition_by: list[str], *order_cols: Column | str
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_cols)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value).over(preceding), lit(0))

    totals = partitioned.groupBy(*keys, "range").agg(F.sum(amount).alias("total"))
    offsets = totals.withColumn("start", sum_preceding(col("total"), keys, "range"))
    offsets = materialize(
        offsets if attributes is None else null_safe_join(offsets, attributes, keys),
        "starts",
    )
    joined = look_up(
        partitioned, offsets, offsets.count(), [*keys, "range"], order_by, "inner"
    )
    return joined.withColumn(
        "before", col("start") + sum_preceding(amount, [*keys, "range"], *sort_cols)
    )
