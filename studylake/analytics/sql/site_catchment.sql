WITH points AS (
    SELECT latitude, longitude, count(*) AS local_studies, list(id) AS studies
    FROM current_points
    GROUP BY ALL
)
SELECT here.latitude, here.longitude, here.local_studies, count(*) AS nearby_points,
    len(list_distinct(flatten(list(there.studies)))) AS nearby_studies
FROM points AS here JOIN points AS there ON 50 >= 2 * 6371 * asin(sqrt(least(
    1,
    sin(radians(there.latitude - here.latitude) / 2) ** 2
    + cos(radians(here.latitude)) * cos(radians(there.latitude))
    * sin(radians(there.longitude - here.longitude) / 2) ** 2
)))
GROUP BY 1, 2, 3
