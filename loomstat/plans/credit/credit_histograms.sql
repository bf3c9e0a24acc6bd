WITH bins AS (
    SELECT variable, response, width, (floor(value / width) * width)::BIGINT AS bin_start, count(*) AS n_rows
    FROM (UNPIVOT credit_applicants ON age, amount, duration INTO NAME variable VALUE value)
    JOIN (VALUES ('amount', 500), ('duration', 5), ('age', 5)) widths(variable, width) USING (variable)
    WHERE response IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (width), n_rows / width / sum(n_rows) OVER (PARTITION BY variable, response) AS density FROM bins
