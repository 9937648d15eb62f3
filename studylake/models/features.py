"""Study features for the models: a bag of tokens and a few log-scaled counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    concat_ws,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    lower,
    split,
    transform,
    when,
)

from studylake.operators.lists import distinct_values, length

LIST_FIELDS = ("conditions", "intervention_types", "intervention_names", "countries")
# Fields that every model may use. Phase, status and dates are excluded as prediction targets.
SHARED_FIELDS = ("sponsor_class", "enrollment_count", *LIST_FIELDS)
NUMERIC_FEATURES = (
    "log_enrollment",
    "log_sites",
    "log_conditions",
    "log_interventions",
)


def with_features(
    studies: DataFrame, codes: Sequence[str] = (), texts: Sequence[str] = ()
) -> DataFrame:
    """Add the `tokens` and `NUMERIC_FEATURES` columns.

    Features come from `SHARED_FIELDS`, the categorical fields in `codes` and the free-text fields
    in `texts`. They are never null: a missing value gets its own token.
    """
    # `greatest` skips nulls, so a missing enrollment counts as zero here.
    enrollment = greatest("enrollment_count", lit(0)).cast("bigint")
    enrollment_bucket = when(
        col("enrollment_count").isNotNull(), _log_bucket(enrollment)
    )
    tokens = [
        array(
            *(_feature_token(field, col(field)) for field in ("sponsor_class", *codes)),
            _feature_token("enrollment", enrollment_bucket),
            _feature_token("sites", _log_bucket(length("countries"))),
        ),
        *(_feature_tokens(field, distinct_values(field)) for field in LIST_FIELDS),
        _feature_tokens(
            "condition_word", _distinct_words(concat_ws(" ", "conditions"))
        ),
        _feature_tokens("word", _distinct_words(concat_ws(" ", *texts))),
    ]
    counts = (
        enrollment,
        length("countries"),
        length("conditions"),
        length("intervention_types"),
    )
    log_counts = {
        name: log1p(count) for name, count in zip(NUMERIC_FEATURES, counts, strict=True)
    }
    return studies.withColumns({"tokens": concat(*tokens), **log_counts})


def _log_bucket(count: Column) -> Column:
    """Bucket a count on a log2 scale so that a linear model can fit non-linear effects."""
    return floor(log2(count + 1))


def _distinct_words(text: Column) -> Column:
    return array_except(split(lower(text), r"[^\p{L}\p{N}]+"), lit([""]))


def _feature_token(prefix: str, value: Column) -> Column:
    return concat_ws("=", lit(prefix), value.cast("string"))


def _feature_tokens(prefix: str, values: Column) -> Column:
    return transform(values, lambda value: _feature_token(prefix, value))
