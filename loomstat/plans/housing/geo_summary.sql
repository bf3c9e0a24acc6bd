SELECT count(*) AS n_points, (SELECT count(*) FROM housing_blocks) - count(*) AS n_missing,
       count(DISTINCT (longitude, latitude)) AS n_locations, min(longitude) AS min_longitude,
       min(latitude) AS min_latitude, max(longitude) AS max_longitude, max(latitude) AS max_latitude
FROM housing_blocks
WHERE isfinite(longitude) AND isfinite(latitude)
