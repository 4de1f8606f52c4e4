WITH children AS (
    SELECT 'etab_options' AS table_name, id_etab AS row_id, id_etab, id_etab AS first_id FROM etab_options
    UNION ALL
    SELECT 'reviews', id_review, id_etab, min(id_review) OVER (PARTITION BY id_etab, author, publish_time)
    FROM reviews
    UNION ALL
    SELECT 'opening_period', id_period, id_etab,
           min(id_period) OVER (PARTITION BY id_etab, open_day, open_hour, open_minute,
                                             close_day, close_hour, close_minute)
    FROM opening_period
),
parents AS (SELECT id_etab FROM etab WHERE google_place_id IS NOT NULL)
SELECT table_name, row_id, 'duplicate' AS reason, first_id AS kept_id
FROM children SEMI JOIN parents USING (id_etab) WHERE row_id != first_id
UNION ALL SELECT table_name, row_id, 'orphan', NULL FROM children ANTI JOIN parents USING (id_etab)
UNION ALL SELECT 'etab', id_etab, 'no_place_id', NULL FROM etab WHERE google_place_id IS NULL
