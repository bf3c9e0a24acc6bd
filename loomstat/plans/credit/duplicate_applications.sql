SELECT min(obs_id) AS obs_id, count(*) AS copies, * EXCLUDE (obs_id)
FROM credit_applicants
GROUP BY ALL
HAVING count(*) > 1
