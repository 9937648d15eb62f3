"""Schema drift detection for the JSON paths and types in stored documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, from_json

from studylake.functions.fingerprints import outline


def schema_drift(raw_df: DataFrame) -> DataFrame:
    """Return each JSON path and type with its version count and first and last seen timestamps.

    Many documents share a schema, so versions are pre-aggregated by schema before each schema
    is exploded into its paths.
    """
    schema_stats = raw_df.groupBy(outline(col("raw_json")).alias("outline")).agg(
        count("*").alias("version_count"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    )
    entry = col("entry")
    path_stats = (
        schema_stats.withColumn(
            "entry", explode(from_json("outline", "array<array<string>>"))
        )
        .groupBy(entry[0].alias("json_path"), entry[1].alias("json_type"))
        .agg(
            F.sum("version_count").alias("version_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    type_count = count_if(col("json_type") != "null").over(
        Window.partitionBy("json_path")
    )
    return path_stats.withColumn("has_type_conflict", type_count > 1)
