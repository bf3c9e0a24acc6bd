WITH counts AS (
    SELECT column_name, value, count(*) AS n_rows
    FROM (UNPIVOT product_listings ON COLUMNS(* EXCLUDE (listing_id, crawl)) INTO NAME column_name VALUE value)
    GROUP BY ALL
)
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value) AS rank, value, n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS share
FROM counts
QUALIFY rank <= 5
