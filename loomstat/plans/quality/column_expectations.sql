WITH listed AS (
    SELECT 'interactions' AS dataset, column_name, column_type, (SELECT count(*) FROM interactions) AS n_rows
    FROM (DESCRIBE interactions)
    UNION ALL
    SELECT 'content_catalog', column_name, column_type, (SELECT count(*) FROM content_catalog)
    FROM (DESCRIBE content_catalog)
    UNION ALL
    SELECT 'product_listings', column_name, column_type, (SELECT count(*) FROM product_listings)
    FROM (DESCRIBE product_listings)
), cells AS (
    SELECT 'interactions' AS dataset, * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM interactions) ON COLUMNS(*))
    UNION ALL
    SELECT 'content_catalog', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM content_catalog) ON COLUMNS(*))
    UNION ALL
    SELECT 'product_listings', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM product_listings) ON COLUMNS(*))
), counts AS (
    SELECT dataset, name, value, count(*) AS n FROM cells GROUP BY ALL
), measured AS (
    SELECT l.dataset, column_name, n_rows, coalesce(sum(n), 0) AS n_values,
           coalesce(sum(n) FILTER (n > 1), 0) AS n_repeated
    FROM listed l LEFT JOIN counts c
      ON c.dataset = l.dataset AND name = column_name AND NOT (column_type = 'DOUBLE' AND value IN ('nan', '-nan'))
    GROUP BY ALL
), checks AS (
    SELECT dataset, column_name, 'not_null' AS expectation, n_rows AS n_checked, n_rows - n_values AS n_unexpected
    FROM measured
    UNION ALL
    SELECT dataset, column_name, 'unique', n_values, n_repeated FROM measured
)
SELECT *, n_unexpected = 0 AS success, avg(100 * success::INT) OVER (PARTITION BY dataset) AS success_percent
FROM checks
