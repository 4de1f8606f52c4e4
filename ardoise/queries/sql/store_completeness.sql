SELECT area, grouping(area) = 1 AS is_total, count(*) AS n_establishments,
       count(*) FILTER (regexp_matches(description, '[^\t-\r\x{85}\p{Z}]')) AS n_with_description,
       count(phone) AS n_with_phone,
       count(*) FILTER (NOT isnan(rating)) AS n_with_rating,
       count(*) FILTER (id_etab IN (SELECT id_etab FROM etab_options)) AS n_with_options,
       count(*) FILTER (id_etab IN (SELECT id_etab FROM opening_period)) AS n_with_hours,
       count(*) FILTER (id_etab IN (SELECT id_etab FROM reviews)) AS n_with_reviews
FROM establishments
GROUP BY ROLLUP (area)
