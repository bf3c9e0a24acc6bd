WITH repos AS (
    SELECT DISTINCT *, trim(regexp_replace(coalesce(readme, ''), '[[:space:]]+', ' ', 'g'), ' ') AS flat
    FROM starred_repos
)
SELECT user_login, repo_id, coalesce(nullif(rtrim(regexp_extract(flat, '^(.*?[.!?] ){3}'), ' '), ''), flat) AS summary,
       format(E'- [{}]({})\n  - Description: {}\n  - Key points: {}',
           repo_name, url, coalesce(description, 'None'), summary)
           AS entry,
       count(*) OVER (PARTITION BY user_login) AS total_repos
FROM repos
