WITH kinds AS (
    SELECT column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'text' WHEN 'TIMESTAMP' THEN 'time' WHEN 'BOOLEAN' THEN 'boolean'
                ELSE 'number' END AS kind
    FROM (DESCRIBE interactions)
), cells AS (
    SELECT column_name, value, CASE WHEN kind = 'number' THEN try_cast(value AS DOUBLE) END AS number,
           CASE WHEN kind = 'time' THEN try_cast(value AS TIMESTAMP) END AS moment
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM interactions) ON COLUMNS(*) INTO NAME column_name VALUE value)
    JOIN kinds USING (column_name)
    WHERE coalesce(isfinite(number), true)
), frequent AS (
    SELECT column_name, list(value ORDER BY n DESC, value)[:5] AS examples
    FROM (SELECT column_name, value, count(*) AS n FROM cells GROUP BY ALL)
    GROUP BY ALL
), size AS (
    SELECT count(*) AS n_rows FROM interactions
)
SELECT column_name, kind, n_rows, n_rows - count(value) AS n_missing,
       100 * n_missing / nullif(n_rows, 0) AS missing_percent, count(DISTINCT value) AS n_distinct,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean, median(number) AS median,
       min(moment) AS first_time, max(moment) AS last_time,
       (epoch_us(last_time) - epoch_us(first_time)) / 86400e6 AS range_days,
       CASE WHEN kind = 'text' THEN coalesce(any_value(examples), []) END AS examples
FROM size, kinds LEFT JOIN cells USING (column_name) LEFT JOIN frequent USING (column_name)
GROUP BY column_name, kind, n_rows
