SELECT reviews.*, n_calls
FROM reviews
JOIN (SELECT id_etab, count(*) AS n_calls FROM calls WHERE route = 'reviews' GROUP BY ALL) USING (id_etab)
