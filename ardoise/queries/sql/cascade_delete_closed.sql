WITH closed AS (
    SELECT id_etab FROM etab JOIN newest_snapshots USING (google_place_id)
    WHERE (doc ->> 'businessStatus') = 'CLOSED_PERMANENTLY'
),
stored AS (
    SELECT 'etab' AS table_name, id_etab AS row_id, id_etab FROM etab
    UNION ALL SELECT 'etab_options', id_etab, id_etab FROM etab_options
    UNION ALL SELECT 'reviews', id_review, id_etab FROM reviews
    UNION ALL SELECT 'opening_period', id_period, id_etab FROM opening_period
)
SELECT * FROM stored ANTI JOIN closed USING (id_etab)
