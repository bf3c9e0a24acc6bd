WITH repos AS (
    SELECT DISTINCT *, floor(date_diff('microsecond', created_at, TIMESTAMP '2024-04-01') / 86400e6) AS age
    FROM starred_repos
), entries(user_login, section, size, subject, value, repo_id) AS (
    SELECT user_login, 'top_starred', 5, repo_name, stars::DOUBLE, repo_id FROM repos
    UNION ALL
    SELECT user_login, 'interesting', 5, repo_name, (10 * stars + 20 * forks - age) / 10, repo_id FROM repos
    UNION ALL
    SELECT user_login, 'language', NULL, repo_language, count(*), 0 FROM repos GROUP BY user_login, repo_language
    UNION ALL
    SELECT user_login, 'topic', 10, topic, count(*), 0
    FROM (SELECT user_login, unnest(topics) AS topic FROM repos)
    GROUP BY user_login, topic
)
SELECT user_login, section,
       row_number() OVER (PARTITION BY user_login, section ORDER BY value DESC, repo_id,
           subject) AS rank, subject, value
FROM entries
WHERE subject IS NOT NULL
QUALIFY size IS NULL OR rank <= size
