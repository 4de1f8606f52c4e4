SELECT author AS review_key, count(DISTINCT id_etab) AS n_establishments,
       list_sort(list(DISTINCT id_etab)) AS establishment_ids, count(*) AS n_rows,
       count(DISTINCT publish_time) AS n_times
FROM reviews
WHERE author IS NOT NULL AND id_etab IS NOT NULL
GROUP BY author
HAVING n_establishments > 1
