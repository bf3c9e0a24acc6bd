WITH labelled AS (
    FROM credit_applicants WHERE response IS NOT NULL
), cells AS (
    SELECT feature, response, x::DOUBLE AS x
    FROM (UNPIVOT labelled ON chk_acct, sav_acct, duration, amount, age, own_res, radio_tv INTO NAME feature VALUE x)
    UNION ALL
    SELECT 'purpose=' || level, response, (purpose IS NOT DISTINCT FROM level)::INT
    FROM labelled, (SELECT DISTINCT purpose AS level FROM labelled WHERE purpose IS NOT NULL)
    UNION ALL
    SELECT 'employment=' || level, response, (employment IS NOT DISTINCT FROM level)::INT
    FROM labelled, (SELECT DISTINCT employment AS level FROM labelled WHERE employment IS NOT NULL)
), binned AS (
    SELECT *, least(9, floor(10 * (x - min(x) OVER f) / nullif(max(x) OVER f - min(x) OVER f, 0))) AS bin,
           count(*) OVER f AS total, avg(x) OVER f AS mean, avg(x) OVER (PARTITION BY feature, response) AS class_mean
    FROM cells
    WINDOW f AS (PARTITION BY feature)
), surprises AS (
    SELECT *, ln(total * count(*) OVER (PARTITION BY feature, bin, response)
                 / count(*) OVER (PARTITION BY feature, bin) / count(*) OVER (PARTITION BY feature, response)) AS gain
    FROM binned
), scores AS (
    SELECT feature, count(x) AS n, coalesce(avg(gain), 0) AS mutual_info,
           sum(pow(class_mean - mean, 2)) / nullif(count(DISTINCT response) - 1, 0)
               / nullif(sum(pow(x - class_mean, 2)), 0) * (count(x) - count(DISTINCT response)) AS f_score
    FROM surprises
    FULL JOIN unnest(['chk_acct', 'sav_acct', 'duration', 'amount', 'age', 'own_res', 'radio_tv']) numbers(feature)
        USING (feature)
    GROUP BY feature
)
SELECT *, row_number() OVER (ORDER BY round(mutual_info, 9) DESC, feature) AS mi_rank,
       row_number() OVER (ORDER BY round(f_score, 9) DESC NULLS LAST, feature) AS f_rank
FROM scores
