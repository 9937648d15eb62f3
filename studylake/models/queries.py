"""Entry points that run the models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from studylake.models import predictions, regions
from studylake.sources.inputs import RAW_STUDIES


def completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each study's completion probability, training on studies that have ended."""
    return predictions.predict_completion(RAW_STUDIES.read(spark, data_dir))


def duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each study's duration in months, even if its dates are missing or partial."""
    return predictions.predict_duration(RAW_STUDIES.read(spark, data_dir))


def phase_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the phase of each interventional study, including those with no reported phase."""
    return predictions.predict_phase(RAW_STUDIES.read(spark, data_dir))


def site_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster site coordinates into twelve regions."""
    return regions.site_regions(RAW_STUDIES.read(spark, data_dir))
