"""Linear models of a study's outcome, duration and phase.

Each model trains on the labelled studies whose latest version predates a cutoff, then scores every
study. Later labelled studies form the held-out `test` split: neither their labels nor their text
are used in training, so they measure performance on unseen studies.
"""

from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from studylake.analytics.core import STUDY_DESIGN_COLUMNS
from studylake.functions import codes
from studylake.history.versions import current_studies
from studylake.models.features import SHARED_FIELDS, NUMERIC_FEATURES, with_features
from studylake.sources.scratch import materialize
from studylake.staging.fields import DATE_FIELDS, with_dates

TRAIN_BEFORE = date(2025, 2, 1)
# Number of feature hashing buckets for tokens. More buckets mean fewer collisions.
HASH_WIDTH = 2**14

_TEXT_FIELDS = ("brief_title", "official_title", "brief_summary")
# Without standardization, regularization shrinks the weights of rare tokens the most.
_TRAINING_PARAMS = {
    "labelCol": "target",
    "regParam": 0.005,
    "standardization": False,
    "maxIter": 30,
}
_RESULT_COLUMNS = ("nct_id", "split", "label")


def predict_completion(
    raw: DataFrame, train_before: date = TRAIN_BEFORE, hash_width: int = HASH_WIDTH
) -> DataFrame:
    """Predict the `probability` that each study completes rather than stops early."""
    completed = codes.has_status(codes.COMPLETED)
    stopped = codes.has_status(*codes.STOPPED_EARLY)
    label = when(completed, 1).when(stopped, 0)
    studies = current_studies(
        raw, *SHARED_FIELDS, *STUDY_DESIGN_COLUMNS, "overall_status"
    )
    examples = _build_examples(
        with_features(studies, codes=STUDY_DESIGN_COLUMNS), label, label, train_before
    )
    min_target, max_target = _target_range(examples)
    if min_target == max_target:
        return examples.select(*_RESULT_COLUMNS, lit(0.5).alias("probability"))
    scored = _fit_and_score(
        examples, LogisticRegression(**_TRAINING_PARAMS), hash_width
    )
    return scored.select(
        *_RESULT_COLUMNS, vector_to_array(col("probability"))[1].alias("probability")
    )


def predict_duration(
    raw: DataFrame, train_before: date = TRAIN_BEFORE, hash_width: int = HASH_WIDTH
) -> DataFrame:
    """Predict each study's duration as `predicted_months` from its design, without date features.

    Durations are skewed, so the model fits their logarithm and predicts a typical duration
    rather than the mean. Predictions are clamped to the range seen in training.
    """
    label = when(col("duration_months") >= 0, col("duration_months"))
    studies = with_dates(
        current_studies(raw, *SHARED_FIELDS, *STUDY_DESIGN_COLUMNS, *DATE_FIELDS)
    )
    examples = _build_examples(
        with_features(studies, codes=STUDY_DESIGN_COLUMNS),
        label,
        log1p(label),
        train_before,
    )
    min_target, max_target = _target_range(examples)
    if min_target == max_target:
        return examples.select(
            *_RESULT_COLUMNS, expm1(lit(min_target)).alias("predicted_months")
        )
    scored = _fit_and_score(
        examples, LinearRegression(solver="l-bfgs", **_TRAINING_PARAMS), hash_width
    )
    clamped = least(greatest("prediction", lit(min_target)), lit(max_target))
    return scored.select(*_RESULT_COLUMNS, expm1(clamped).alias("predicted_months"))


def predict_phase(
    raw: DataFrame, train_before: date = TRAIN_BEFORE, hash_width: int = HASH_WIDTH
) -> DataFrame:
    """Return each interventional study's `predicted_phase` (1 to 4), based on its text and size."""
    phases = lit(list(codes.NUMBERED_PHASES))
    label = when(array_contains(phases, col("phase")), col("phase"))
    studies = current_studies(
        raw, *SHARED_FIELDS, *STUDY_DESIGN_COLUMNS, *_TEXT_FIELDS
    ).filter(col("study_type") == codes.INTERVENTIONAL)
    target = array_position(phases, label) - 1
    examples = _build_examples(
        with_features(studies, texts=_TEXT_FIELDS), label, target, train_before
    )
    min_target, max_target = _target_range(examples)
    if min_target == max_target:
        return examples.select(
            *_RESULT_COLUMNS, phases[int(min_target)].alias("predicted_phase")
        )
    estimator = LogisticRegression(family="multinomial", **_TRAINING_PARAMS)
    scored = _fit_and_score(examples, estimator, hash_width)
    return scored.select(
        *_RESULT_COLUMNS, phases[col("prediction").cast("int")].alias("predicted_phase")
    )


def _build_examples(
    studies: DataFrame, label: Column, target: Column, train_before: date
) -> DataFrame:
    """Materialize each study's features with its `label`, numeric `target` and `split`."""
    split = (
        when(label.isNull(), "unlabelled")
        .when(col("ingested_at").cast("date") < train_before, "train")
        .otherwise("test")
    )
    labelled = studies.withColumns(
        {"split": split, "label": label, "target": target.cast("double")}
    )
    return materialize(
        labelled.select(*_RESULT_COLUMNS, "target", "tokens", *NUMERIC_FEATURES),
        "examples",
    )


def _training_rows(examples: DataFrame) -> DataFrame:
    return examples.filter(col("split") == "train")


def _target_range(examples: DataFrame) -> tuple[float, float]:
    """Return the min and max training target. If they are equal there is nothing to fit."""
    min_target, max_target = (
        _training_rows(examples).agg(F.min("target"), F.max("target")).first()
    )
    return min_target or 0.0, max_target or 0.0


def _fit_and_score(
    examples: DataFrame, estimator: Estimator, hash_width: int
) -> DataFrame:
    hashing_tf = HashingTF(numFeatures=hash_width, inputCol="tokens", outputCol="bag")
    assembler = VectorAssembler(
        inputCols=["bag", *NUMERIC_FEATURES], outputCol="features"
    )
    # Clear the assembler's per-feature column metadata, which would bloat every downstream plan.
    featurized = assembler.transform(hashing_tf.transform(examples)).withMetadata(
        "features", {}
    )
    return estimator.fit(_training_rows(featurized)).transform(featurized)
