WITH pieces AS (
    SELECT user_login, repo_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT DISTINCT user_login, repo_id, string_split(readme, E'\n\n') AS parts FROM starred_repos)
)
SELECT user_login, repo_id, trim(split_part(piece, ':', 1), E' \t\n\r\f' || chr(11)) AS heading,
       arg_max(trim(substr(piece, strpos(piece, ':') + 1), E' \t\n\r\f' || chr(11)), place) AS body
FROM pieces
WHERE contains(piece, ':')
GROUP BY ALL
