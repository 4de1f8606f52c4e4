WITH dated AS (
    SELECT id_etab, stars,
           date_trunc('month', try_cast(regexp_extract(publish_time, '^\d{4}-\d\d-\d\d') AS DATE))::DATE AS month
    FROM remaining_reviews
    WHERE id_etab IS NOT NULL AND stars IS NOT NULL AND month IS NOT NULL
)
SELECT m.id_etab, m.month, count(*) FILTER (d.month = m.month) AS n_reviews,
       avg(stars) FILTER (d.month = m.month) AS mean_rating, count(*) AS n_trailing, avg(stars) AS mean_trailing
FROM (SELECT DISTINCT id_etab, month FROM dated) m
JOIN dated d ON d.id_etab = m.id_etab AND date_diff('month', d.month, m.month) BETWEEN 0 AND 11
GROUP BY m.id_etab, m.month
