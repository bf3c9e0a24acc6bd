WITH scores AS (
    SELECT bureau_score AS score, count(*) FILTER (response = 1) AS good, count(*) FILTER (response = 0) AS bad
    FROM credit_applicants
    WHERE response IN (0, 1) AND isfinite(bureau_score)
    GROUP BY ALL
), points AS (
    SELECT *, sum(good) OVER falling AS tp, sum(bad) OVER falling AS fp, lead(score) OVER falling AS lower,
           sum(good) OVER () AS all_good, sum(bad) OVER () AS all_bad
    FROM scores
    WINDOW falling AS (ORDER BY score DESC)
)
SELECT tp, fp, score, tp / all_good AS tpr, fp / all_bad AS fpr, (score + lower) / 2 AS cutoff,
       row_number() OVER (ORDER BY tp * all_bad - fp * all_good DESC, score) = 1 AS is_best,
       sum(good * (all_bad - fp + bad / 2)) OVER () / all_good / all_bad AS auc
FROM points
WHERE all_good > 0 AND all_bad > 0
