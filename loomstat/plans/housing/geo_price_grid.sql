SELECT floor(4 * longitude)::INT AS cell_x, floor(4 * latitude)::INT AS cell_y, count(*) AS n_blocks,
       avg(median_house_value) AS mean_value, sum(population) AS total_population
FROM housing_blocks
WHERE abs(longitude) <= 180 AND abs(latitude) <= 90 AND isfinite(median_house_value) AND isfinite(population)
GROUP BY ALL
