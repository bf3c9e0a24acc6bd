WITH cells AS (
    SELECT variable, response, value::DOUBLE AS value
    FROM (UNPIVOT credit_applicants ON age, duration INTO NAME variable VALUE value)
    WHERE response IS NOT NULL
), grid AS (
    SELECT variable, point_no, low + (high - low) * point_no / 511 AS x
    FROM (SELECT variable, min(value) AS low, max(value) AS high FROM cells GROUP BY ALL), range(512) points(point_no)
), curves AS (
    SELECT variable, response, quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr, stddev_samp(value) AS sd,
           0.9 * CASE WHEN iqr = 0 THEN sd ELSE least(sd, iqr / 1.34) END * pow(count(*), -0.2) AS bandwidth
    FROM cells
    GROUP BY variable, response
    HAVING count(DISTINCT value) > 1
), densities AS (
    SELECT variable, response, point_no, x, bandwidth,
           avg(exp(-pow((x - value) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS density
    FROM cells JOIN curves USING (variable, response) JOIN grid USING (variable)
    GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density) FROM densities
