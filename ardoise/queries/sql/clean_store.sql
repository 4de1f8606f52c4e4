WITH rated AS (
    SELECT id_etab, rating IS NULL OR isnan(rating) AS missing,
           if(missing, avg(rating) FILTER (NOT isnan(rating)) OVER (), rating) AS rating
    FROM etab
),
flags AS (SELECT id_etab, coalesce(COLUMNS(* EXCLUDE id_etab), false) FROM etab_options)
SELECT id_etab, rating, coalesce(missing, false) AS rating_was_missing, flags.* EXCLUDE id_etab
FROM rated FULL JOIN flags USING (id_etab)
