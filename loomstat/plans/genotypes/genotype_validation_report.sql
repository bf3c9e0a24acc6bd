WITH fields AS (
    SELECT sample_id, line_no, [trim(field, E' \t\n\r\f' || chr(11)) FOR field IN string_split(raw_line, E'\t')] AS f
    FROM genotype_lines
    WHERE NOT starts_with(raw_line, '#') AND trim(raw_line, E' \t\n\r\f' || chr(11)) <> ''
), judged AS (
    SELECT sample_id, line_no, CASE
        WHEN len(f) <> 4 THEN 'fields'
        WHEN NOT regexp_full_match(f[1], '(rs|i)[0-9]+') THEN 'rsid'
        WHEN NOT list_contains(range(1, 23)::VARCHAR[] || ['X', 'Y', 'MT'], upper(f[2])) THEN 'chromosome'
        WHEN NOT regexp_full_match(f[3], '[0-9]{1,18}') OR try_cast(f[3] AS BIGINT) = 0 THEN 'position'
        WHEN NOT regexp_full_match(upper(f[4]), '[ACGT]{1,2}|--|D|I|DD|II|DI') THEN 'genotype'
    END AS reason
    FROM fields
)
SELECT sample_id, count(line_no) AS n_lines, count(reason) AS n_invalid,
       coalesce(list(line_no || ':' || reason ORDER BY line_no) FILTER (reason IS NOT NULL), [])[:10] AS first_errors,
       count(reason) = 0 AS is_valid
FROM (SELECT DISTINCT sample_id FROM genotype_lines) LEFT JOIN judged USING (sample_id)
GROUP BY sample_id
