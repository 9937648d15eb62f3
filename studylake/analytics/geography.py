"""Geographic reports on current studies by country, facility and proximity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    asc_nulls_first,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
)

from studylake.functions.codes import RECRUITING, has_status
from studylake.functions.geo import is_valid_coordinate
from studylake.functions.numbers import percentage, to_double
from studylake.history.versions import current_studies
from studylake.operators.lists import distinct_values
from studylake.operators.proximity import POINT_COLUMNS, sum_within_radius
from studylake.operators.ranking import with_rank
from studylake.sources.scratch import materialize
from studylake.staging.relations import LOCATIONS

CONDITIONS_PER_COUNTRY = 5
CATCHMENT_KM = 50.0


def top_conditions_by_country(
    raw: DataFrame, limit: int = CONDITIONS_PER_COUNTRY
) -> DataFrame:
    """Return each country's top conditions by study count, with their percent of its studies."""
    # Prepend a null sentinel to each study's conditions. Its count is the country total, which no
    # condition exceeds, so it sorts first and provides the total without a second pass or a join.
    conditions_with_sentinel = array_prepend(
        distinct_values("conditions"), lit(None).cast("string")
    )
    counts = (
        current_studies(raw, "countries", "conditions")
        .select(
            explode(distinct_values("countries")).alias("country"),
            conditions_with_sentinel.alias("names"),
        )
        .select("country", explode("names").alias("condition_name"))
        .groupBy("country", "condition_name")
        .agg(count("*").alias("trial_count"))
    )
    country_window = Window.partitionBy("country")
    rank_window = country_window.orderBy(
        desc("trial_count"), asc_nulls_first("condition_name")
    )
    return (
        counts.withColumn("row", row_number().over(rank_window))
        # Spark pushes this limit down to each task before shuffling by country.
        .filter(col("row") <= limit + 1)
        .withColumn("country_trials", F.max("trial_count").over(country_window))
        .filter(col("condition_name").isNotNull())
        .select(
            "country",
            "condition_name",
            (col("row") - 1).alias("place"),
            "trial_count",
            "country_trials",
            percentage(col("trial_count"), col("country_trials")).alias(
                "pct_of_country"
            ),
        )
    )


def facility_activity(raw: DataFrame) -> DataFrame:
    """Count studies and sponsors per facility, and rank facilities within each country."""
    site_cols = ("facility", "city", "country")
    studies = current_studies(
        raw,
        "overall_status",
        "sponsor_name",
        *(LOCATIONS.fields[col_name] for col_name in site_cols),
    )
    counts = (
        LOCATIONS.rows(
            studies, *site_cols, keep=("nct_id", "overall_status", "sponsor_name")
        )
        .dropna(subset=["facility", "country"])
        .distinct()
        .groupBy(*site_cols)
        .agg(
            count("*").alias("study_count"),
            count_if(has_status(RECRUITING)).alias("recruiting_count"),
            count_distinct("sponsor_name").alias("sponsor_count"),
        )
    )
    return with_rank(
        materialize(counts, "facilities"), "study_count", "country_rank", ["country"]
    )


def study_points(raw: DataFrame) -> DataFrame:
    """Return one row per study and distinct valid coordinate among its current sites."""
    latitude = to_double(col("latitudes"))
    longitude = to_double(col("longitudes"))
    return (
        current_studies(raw, "latitudes", "longitudes")
        .select("nct_id", inline(arrays_zip("latitudes", "longitudes")))
        .select("nct_id", latitude.alias("latitude"), longitude.alias("longitude"))
        .filter(is_valid_coordinate(col("latitude"), col("longitude")))
        .distinct()
    )


def site_catchment(raw: DataFrame, radius_km: float = CATCHMENT_KM) -> DataFrame:
    """Count the studies at each site coordinate, and the points and studies within `radius_km`.

    Studies with identical point sets are first aggregated into one weighted set, which removes
    most of the skew caused by popular cities.
    """
    weighted_point_sets = materialize(
        study_points(raw).groupBy("nct_id")
        # Each list holds the sites of a single document, which are already in one partition.
        .agg(sort_array(collect_list(struct(*POINT_COLUMNS))).alias("points"))
        .groupBy("points")
        .agg(F.min("nct_id").alias("first_study"), count("*").alias("studies"))
        .select("first_study", "studies", inline("points")),
        "footprints",
    )
    points = materialize(
        weighted_point_sets.groupBy(*POINT_COLUMNS).agg(
            F.sum("studies").alias("local_studies")
        ),
        "points",
    )

    def to_search_items(
        sites: DataFrame,
        key_cols: Sequence[str],
        point_weight: int,
        study_weight: Column,
    ) -> DataFrame:
        return sites.select(
            to_json(struct(*key_cols)).alias("item"),
            *POINT_COLUMNS,
            lit(point_weight).alias("nearby_points"),
            study_weight.alias("nearby_studies"),
        )

    # Include each point as its own item so that one radius search counts both points and studies.
    search_items = to_search_items(
        weighted_point_sets, ["first_study"], 0, col("studies")
    ).unionByName(to_search_items(points, POINT_COLUMNS, 1, lit(0)))
    nearby_counts = sum_within_radius(
        search_items, ["nearby_points", "nearby_studies"], radius_km
    )
    return points.join(nearby_counts, list(POINT_COLUMNS))
