WITH decisions AS (
    SELECT model, response = 1 AS is_good,
           CASE model WHEN 'account' THEN chk_acct >= 2 WHEN 'bureau' THEN bureau_score > 0.5
                ELSE bureau_score > 0.7 END AS accepts
    FROM unnest(['account', 'bureau', 'bureau_strict']) models(model)
    LEFT JOIN credit_applicants ON response IN (0, 1) AND isfinite(bureau_score) AND chk_acct IS NOT NULL
), counts AS (
    SELECT model, count(*) FILTER (accepts AND is_good) AS tp, count(*) FILTER (accepts AND NOT is_good) AS fp,
           count(*) FILTER (NOT accepts AND NOT is_good) AS tn, count(*) FILTER (NOT accepts AND is_good) AS fn,
           avg((accepts = is_good)::INT) AS accuracy,
           avg(accepts::INT) * avg(is_good::INT) + avg(1 - accepts::INT) * avg(1 - is_good::INT) AS chance
    FROM decisions
    GROUP BY model
)
SELECT * EXCLUDE (chance), tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
       tp / nullif(tp + fp, 0) AS ppv, tn / nullif(tn + fn, 0) AS npv,
       (accuracy - chance) / nullif(1 - chance, 0) AS kappa,
       row_number() OVER (ORDER BY tp + tn DESC, model) = 1 AS is_best
FROM counts
