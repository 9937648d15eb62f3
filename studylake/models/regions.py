"""Cluster study sites into geographic regions with spherical k-means."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, lit

from studylake.analytics.geography import study_points
from studylake.functions.geo import unit_vector
from studylake.operators.proximity import POINT_COLUMNS
from studylake.operators.ranking import summary_place
from studylake.sources.scratch import materialize

REGIONS = 12
_RANDOM_SEED = 1


def site_regions(raw: DataFrame, n_regions: int = REGIONS) -> DataFrame:
    """Return each distinct site coordinate with its study count, region and region centroid.

    Points are unit vectors weighted by study count. Cosine distance keeps the centroids on the
    sphere, where it gives the same ordering as Euclidean distance.
    """
    points = materialize(
        study_points(raw).groupBy(*POINT_COLUMNS).agg(count("*").alias("study_count")),
        "points",
    )
    if points.count() <= n_regions:
        return points.withColumns(
            {
                "region_id": summary_place(*map(col, POINT_COLUMNS)) - 1,
                "center_latitude": col("latitude"),
                "center_longitude": col("longitude"),
            }
        )
    position = unit_vector(col("latitude"), col("longitude"))
    vectors = points.withColumn("features", array_to_vector(array(*position)))
    model = KMeans(
        k=n_regions,
        weightCol="study_count",
        predictionCol="region_id",
        distanceMeasure="cosine",
        maxIter=100,
        tol=1e-6,
        seed=_RANDOM_SEED,
    ).fit(vectors)
    centroids = model.clusterCenters()
    latitudes = [math.degrees(math.atan2(z, math.hypot(x, y))) for x, y, z in centroids]
    longitudes = [math.degrees(math.atan2(y, x)) for x, y, _ in centroids]
    region_id = col("region_id")
    return model.transform(vectors).select(
        *points.columns,
        region_id,
        lit(latitudes)[region_id].alias("center_latitude"),
        lit(longitudes)[region_id].alias("center_longitude"),
    )
