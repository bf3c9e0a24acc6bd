SELECT *, sum(stars) OVER (PARTITION BY user_login ORDER BY created_at, repo_id) AS user_total,
       sum(stars) OVER (ORDER BY created_at, repo_id, user_login) AS overall_total
FROM (SELECT DISTINCT user_login, repo_id, created_at, stars FROM starred_repos)
