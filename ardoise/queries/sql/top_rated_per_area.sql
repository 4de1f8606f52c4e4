WITH counted AS (SELECT id_etab, count(DISTINCT [author, publish_time]) AS n FROM reviews GROUP BY ALL)
SELECT area, amenity,
       row_number() OVER (PARTITION BY area, amenity ORDER BY rating DESC, n DESC NULLS LAST, id_etab)::INT AS rank,
       id_etab, nom, rating, coalesce(n, 0) AS n_reviews
FROM establishments JOIN amenities USING (id_etab) LEFT JOIN counted USING (id_etab)
WHERE flag AND area IS NOT NULL AND rating BETWEEN 1 AND 5 AND NOT isnan(rating)
QUALIFY rank <= 10
