"""Detect personal data (PII) by format, then bootstrap further matches from context patterns.

Well-formed emails, IP addresses, card numbers and phone numbers are the seeds. Every seed and every
other identifier-like string is an instance, linked to the lexical patterns that surround it
anywhere in the corpus. Each pattern in this graph is scored by the fraction of its labelled
instances that are of one kind, and trusted patterns propagate that kind to their unlabelled
instances. The newly labelled instances support further patterns in the next pass (based on
Agichtein and Gravano, "Snowball", 2000).
"""

import math
from collections.abc import Iterable
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    nullif,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from studylake.llm import identifiers
from studylake.llm.tasks import Columns, map_texts
from studylake.llm.verdicts import ROW_KEY, select_keyed_texts, join_row_results
from studylake.operators.skew import look_up
from studylake.sources.scratch import materialize, materialize_job

PASSES = 3
# Minimum fraction of a pattern's labelled instances that are of one kind (Wilson lower bound, z=2).
MIN_PRECISION = 0.5
MIN_SUPPORT = 5
# Fraction of a pattern's confidence that a discovered instance inherits. Limits semantic drift.
CONFIDENCE_DECAY = 0.9

_WILSON_Z = 2
# Family-wise error rate: the probability that any pattern in a corpus is significant by chance.
_SIGNIFICANCE_LEVEL = 0.01
_MENTION_SCHEMA = (
    "kind string, start int, end int, instance string, patterns array<string>"
)


def find_personal_data(
    docs: DataFrame,
    passes: int = PASSES,
    min_precision: float = MIN_PRECISION,
    min_support: int = MIN_SUPPORT,
    examples: DataFrame | None = None,
) -> DataFrame:
    """Return each document's `spans` (`kind`, `start`, `end`, `learned`), sorted by kind and start.

    Offsets are zero-based code points, end exclusive. Seeds of different kinds may overlap, but a
    learned span never overlaps another span. Null or empty text has no spans. Duplicate rows each
    get a result but add no evidence. `text_hash` distinguishes rows with a duplicate or null
    `doc_id`.

    `examples` adds seeds that cannot be detected by format, such as a few known record numbers or
    access keys. Each row has an arbitrary `kind` and an `identifier` of at least six characters
    containing a digit, at sign or underscore. Matching is case-insensitive, and rows with a null
    are ignored. The resulting spans are marked as learned, and custom kinds sort after the four
    built-in kinds.
    """

    def build_spans() -> DataFrame:
        scanned = materialize(_scan(docs), "mentions")
        mentions = scanned.select("row", inline("mentions"))
        seeds = _find_seed_instances(mentions, examples)
        learned, n_learned = _bootstrap(
            mentions, seeds, passes, min_precision, min_support
        )
        candidates = mentions.filter(col("kind").isNull()).select(
            "row", "start", "end", "instance"
        )
        learned_spans = (
            look_up(
                candidates, learned, n_learned, ["instance"], ["row", "start"], "inner"
            )
            .groupBy("row")
            .agg(
                collect_list(_span(struct("kind", "start", "end"), True)).alias("added")
            )
        )
        seed_mentions = F.filter("mentions", lambda mention: mention.kind.isNotNull())
        spans = concat(
            transform(seed_mentions, lambda mention: _span(mention, False)),
            coalesce("added", array()),
        )
        sorted_spans = transform(
            sort_array(spans), lambda span: span.dropFields("place")
        )
        joined = scanned.join(learned_spans, "row", "left")
        return joined.select("doc_id", "text_hash", sorted_spans.alias("spans"))

    return materialize_job(docs.sparkSession, build_spans, "spans")


def redact_personal_data(
    docs: DataFrame, passes: int = PASSES, examples: DataFrame | None = None
) -> DataFrame:
    """Replace each span with a placeholder such as `[EMAIL]`, keeping all rows and columns.

    Overlapping spans share the first span's placeholder. Text without spans is left unchanged.
    """
    detections = find_personal_data(docs, passes, examples=examples).filter(
        size("spans") > 0
    )
    detections = materialize(detections.dropDuplicates(ROW_KEY), "found")
    n_spans = detections.agg(F.sum(size("spans"))).first()[0] or 0
    joined = join_row_results(docs, detections, n_spans, "left")
    text = col("row.text").cast("string")
    # Only send texts that have spans to the Python UDF.
    redacted = arrow_udf(_redact, "string")(
        when(col("spans").isNotNull(), text), "spans"
    )
    row = col("row").withField("text", coalesce(redacted, text))
    return joined.select(row.alias("row")).select("row.*")


def _scan(docs: DataFrame) -> DataFrame:
    """Assign each document a unique `row` id and extract its seed and candidate `mentions`."""

    def extract_mentions(raw_text: pa.Scalar) -> Iterable[tuple]:
        text = raw_text.as_buffer().to_pybytes().decode(errors="replace")
        seeds = identifiers.find_seed_mentions(text)
        for mention in chain(seeds, identifiers.find_candidate_mentions(text, seeds)):
            instance = text[mention.start : mention.end].lower()
            yield *mention, instance, identifiers.context_patterns(text, mention)

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        matches = pc.match_substring_regex(
            batch["text"], identifiers.CANDIDATE_PREFILTER
        ).to_pylist()
        mentions = [
            list(extract_mentions(t)) if matched else []
            for t, matched in zip(batch["text"], matches)
        ]
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "mentions": mentions,
        }

    schema = f"doc_id long, text_hash long, mentions array<struct<{_MENTION_SCHEMA}>>"
    scanned = map_texts(select_keyed_texts(docs), scan_batch, schema)

    def hash_mention(mention: Column) -> Column:
        """Hash the instance and patterns so that no raw identifier reaches a scratch table."""
        patterns = transform(mention.patterns, lambda pattern: xxhash64(pattern))
        hashed = mention.withField("instance", xxhash64(mention.instance))
        return hashed.withField("patterns", patterns)

    return scanned.withColumns(
        {
            "mentions": transform("mentions", hash_mention),
            "row": monotonically_increasing_id(),
        }
    )


def _find_seed_instances(mentions: DataFrame, examples: DataFrame | None) -> DataFrame:
    """Return one `kind` for each `instance` that is well formed or listed in `examples`."""
    seeds = mentions.select("instance", "kind")
    if examples is not None:
        valid_examples = examples.filter(col("identifier").isNotNull())
        instance = xxhash64(lower(col("identifier").cast("string")))
        seeds = seeds.union(valid_examples.select(instance, col("kind").cast("string")))
    return seeds.dropna().groupBy("instance").agg(F.min("kind").alias("kind"))


def _bootstrap(
    mentions: DataFrame,
    seeds: DataFrame,
    passes: int,
    min_precision: float,
    min_support: int,
) -> tuple[DataFrame, int]:
    """Return the `kind` of each seed or discovered `instance`, and the instance count."""
    edges = materialize(
        mentions.select("instance", explode("patterns").alias("pattern")).distinct(),
        "edges",
    )
    labelled = materialize(seeds.withColumn("confidence", lit(1.0)), "seeds")
    n_labelled = labelled.count()
    for _ in range(passes):
        annotated_edges = look_up(
            edges, labelled, n_labelled, ["instance"], ["pattern"]
        )
        trusted = materialize(
            _trusted_patterns(annotated_edges, min_precision, min_support), "patterns"
        )
        if not (n_trusted := trusted.count()):
            break
        unlabelled = annotated_edges.filter(col("kind").isNull()).select(
            "instance", "pattern"
        )
        best = F.max(struct("precision", "kind"))
        discovered = materialize(
            look_up(unlabelled, trusted, n_trusted, ["pattern"], ["instance"], "inner")
            .groupBy("instance")
            .agg(
                best["kind"].alias("kind"),
                (CONFIDENCE_DECAY * best["precision"]).alias("confidence"),
            ),
            "discovered",
        )
        if not (n_discovered := discovered.count()):
            break
        labelled = labelled.unionByName(discovered)
        n_labelled = n_labelled + n_discovered
    return labelled.drop("confidence"), n_labelled


def _trusted_patterns(
    edges: DataFrame, min_precision: float, min_support: int
) -> DataFrame:
    """Return each trusted pattern's top `kind` and its `precision` over labelled instances.

    Unlabelled instances do not count as negatives. However, when one kind dominates the corpus, any
    common word has high precision, so a pattern must also be discriminative. It must either match
    little besides that kind, or match it at a significantly higher rate than the rest of the
    corpus, measured over labelled instances or over all instances.
    """

    def aggregate_by_kind(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys, "kind").agg(
            # Round so that floating-point summation order cannot decide a tie.
            F.round(coalesce(F.sum("confidence"), lit(0.0)), 6).alias("support"),
            count("kind").alias("known"),
            count("*").alias("n"),
        )

    kind_stats = aggregate_by_kind(
        edges.select("instance", "kind", "confidence").distinct()
    ).collect()
    total_labelled = sum(row.known for row in kind_stats)
    total_instances = sum(row.n for row in kind_stats)
    kind_support = lit(0.0)
    for row in kind_stats:
        kind_support = when(col("kind") == row.kind, row.support).otherwise(
            kind_support
        )

    top_kind = F.max(struct("support", "kind"))
    pattern_stats = (
        aggregate_by_kind(edges, "pattern")
        .groupBy("pattern")
        .agg(
            top_kind.alias("main"), F.sum("known").alias("known"), F.sum("n").alias("n")
        )
        .select("pattern", "main.*", nullif("known", lit(0)).alias("known"), "n")
    )
    support = col("support")
    n_labelled = col("known")
    n = col("n")
    significance = greatest(
        _chernoff_exponent(
            support, n_labelled, kind_support - support, total_labelled - n_labelled
        ),
        _chernoff_exponent(support, n, kind_support - support, total_instances - n),
    )
    # Bonferroni correction: the labelled instance count approximates the number of patterns with
    # enough support to be tested.
    is_significant = significance >= math.log(
        (total_labelled + 1) / _SIGNIFICANCE_LEVEL
    )
    return pattern_stats.filter(
        (support >= min_support)
        & (_wilson_lower_bound(support, n_labelled) >= min_precision)
        & (is_significant | (_wilson_lower_bound(support, n) >= min_precision))
    ).select("pattern", "kind", (support / n_labelled).alias("precision"))


def _wilson_lower_bound(hits: Column, n: Column) -> Column:
    """Return the lower bound of the Wilson score interval for `hits / n`."""
    z = _WILSON_Z
    return (hits + z**2 / 2 - z * sqrt(hits * (n - hits) / n + z**2 / 4)) / (n + z**2)


def _chernoff_exponent(
    hits: Column, n: Column, baseline_hits: Column, n_baseline: Column
) -> Column:
    """Return the negative log Chernoff bound on at least `hits` of `n` at the baseline rate."""
    baseline_rate = (baseline_hits + 0.5) / (n_baseline + 1)
    hit_term, miss_term = (
        when(observed > 0, observed * log(observed / expected)).otherwise(0.0)
        for observed, expected in (
            (hits, n * baseline_rate),
            (n - hits, n * (1 - baseline_rate)),
        )
    )
    return when(hits > n * baseline_rate, hit_term + miss_term).otherwise(0.0)


def _span(mention: Column, learned: bool) -> Column:
    kind_rank = array_position(array(*map(lit, identifiers.KINDS)), mention["kind"])
    kind_rank = when(kind_rank > 0, kind_rank).otherwise(len(identifiers.KINDS) + 1)
    fields = (mention[name].alias(name) for name in ("kind", "start", "end"))
    return struct(kind_rank.alias("place"), *fields, lit(learned).alias("learned"))


def _redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def redact_text(text: str, text_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in sorted(text_spans, key=lambda span: span["start"]):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join(parts) + text[cursor:]

    pairs = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [redact_text(*pair) if pair[1] else None for pair in pairs], pa.string()
    )
