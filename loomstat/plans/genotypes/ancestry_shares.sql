WITH fields AS (
    SELECT sample_id, line_no, [trim(field, E' \t\n\r\f' || chr(11)) FOR field IN string_split(raw_line, E'\t')] AS f
    FROM genotype_lines
    WHERE NOT starts_with(raw_line, '#') AND trim(raw_line, E' \t\n\r\f' || chr(11)) <> ''
), calls AS (
    SELECT sample_id, line_no, f[1] AS rsid, upper(f[2]) AS chromosome, upper(f[4]) AS genotype
    FROM fields
    WHERE len(f) = 4 AND regexp_full_match(rsid, '(rs|i)[0-9]+')
      AND list_contains(range(1, 23)::VARCHAR[] || ['X', 'Y', 'MT'], chromosome)
      AND regexp_full_match(f[3], '[0-9]{1,18}') AND try_cast(f[3] AS BIGINT) > 0
      AND regexp_full_match(genotype, '[ACGT]{1,2}|--|D|I|DD|II|DI')
), markers AS (
    SELECT s.sample_id, m.*, genotype, length(genotype) - length(replace(genotype, allele, '')) AS n_alleles
    FROM (SELECT DISTINCT sample_id FROM genotype_lines) s
    JOIN marker_panel m ON panel = 'ancestry'
    LEFT JOIN (SELECT sample_id, rsid, nullif(arg_min(genotype, line_no), '--') AS genotype FROM calls GROUP BY ALL)
        USING (sample_id, rsid)
), scores AS (
    SELECT sample_id, trait AS population, coalesce(sum(weight) FILTER (n_alleles > 0), 0) AS score
    FROM markers
    GROUP BY ALL
)
SELECT *, 100 * score / sum(score) OVER (PARTITION BY sample_id) AS percent
FROM scores
QUALIFY sum(score) OVER (PARTITION BY sample_id) > 0
