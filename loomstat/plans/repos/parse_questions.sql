WITH lines AS (
    SELECT user_login, repo_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place,
           E' \t\n\r\f' || chr(11) AS blanks
    FROM (SELECT DISTINCT user_login, repo_id, string_split(readme, E'\n') AS parts FROM starred_repos)
)
SELECT user_login, repo_id, row_number() OVER (PARTITION BY user_login, repo_id ORDER BY place) AS question_no,
       trim(regexp_replace(trim(line, blanks), '^(Q|Question):', ''), blanks) AS question
FROM lines
WHERE NOT starts_with(line, 'Here are') AND trim(line, blanks) <> ''
