WITH languages AS (
    SELECT DISTINCT ON (id_etab) id_etab, original_language_code AS top_language
    FROM (SELECT id_etab, original_language_code, count(*) AS n FROM remaining_reviews GROUP BY ALL)
    WHERE original_language_code IS NOT NULL
    ORDER BY n DESC, original_language_code
)
SELECT id_etab, count(id_review) AS n_reviews, count(stars) AS n_rated, count(*) FILTER (stars <= 2) AS n_low,
       count(*) FILTER (stars >= 4) AS n_high, avg(stars) AS mean_rating,
       avg(stars) - if(isnan(etab.rating), NULL, etab.rating) AS rating_gap, top_language
FROM etab LEFT JOIN remaining_reviews USING (id_etab) LEFT JOIN languages USING (id_etab)
GROUP BY id_etab, etab.rating, top_language
