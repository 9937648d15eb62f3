"""Detection of possible duplicate study registrations by matching their current titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from studylake.functions.text import title_key
from studylake.history.versions import current_studies
from studylake.operators.components import connected_components
from studylake.operators.skew import salted_join
from studylake.sources.scratch import materialize

TITLE_FIELDS = ("brief_title", "official_title")


def duplicate_titles(raw_df: DataFrame) -> DataFrame:
    """Return studies that share a brief title, with each group's size and minimum `nct_id`."""
    studies = (
        materialize(
            current_studies(raw_df, "brief_title").select("nct_id", "brief_title"),
            "titles",
        )
        .withColumn("title_key", title_key(col("brief_title")))
        .filter(col("title_key").isNotNull())
    )
    return _find_duplicates(studies, ["title_key"])


def duplicate_clusters(raw_df: DataFrame) -> DataFrame:
    """Assign every study to a cluster, using connected components over shared titles.

    Studies that share a title are linked only to the group's minimum `nct_id` rather than
    pairwise, so even a common placeholder title adds just one edge per study.
    """
    studies = materialize(
        current_studies(raw_df, *TITLE_FIELDS).select(
            "nct_id", *(title_key(col(field)).alias(field) for field in TITLE_FIELDS)
        ),
        "titles",
    )
    titles = studies.unpivot("nct_id", list(TITLE_FIELDS), "kind", "title").dropna()
    edges = _find_duplicates(titles, ["kind", "title"]).select(
        col("nct_id").alias("one"), col("first_nct_id").alias("other")
    )
    members = materialize(
        connected_components(edges).toDF("nct_id", "component"), "members"
    )
    return studies.join(
        _find_duplicates(members, ["component"]), "nct_id", "left"
    ).select(
        "nct_id",
        coalesce("first_nct_id", "nct_id").alias("cluster_id"),
        coalesce("study_count", lit(1)).alias("cluster_size"),
    )


def _find_duplicates(studies: DataFrame, keys: list[str]) -> DataFrame:
    """Return studies with duplicate `keys`, adding the group's `study_count` and `first_nct_id`."""
    duplicate_groups = (
        studies.groupBy(*keys)
        .agg(count("*").alias("study_count"), F.min("nct_id").alias("first_nct_id"))
        .filter(col("study_count") > 1)
    )
    return salted_join(studies, duplicate_groups, keys, ["nct_id"])
