WITH stating AS (
    SELECT DISTINCT ON (google_place_id) * FROM snapshots WHERE len(periods) > 0 ORDER BY ingest_date DESC, file_key
),
wanted AS (SELECT id_etab, unnest(periods, recursive := true) FROM stating JOIN place_ids USING (google_place_id)),
combined AS (
    SELECT * EXCLUDE id_period, bool_or(id_period IS NULL) AS is_wanted, min(id_period) AS lowest_id
    FROM (FROM opening_period UNION ALL BY NAME FROM wanted)
    GROUP BY ALL
)
SELECT * EXCLUDE (is_wanted, lowest_id),
       CASE WHEN lowest_id IS NULL THEN 'added' WHEN is_wanted THEN 'kept'
            WHEN id_etab IN (SELECT id_etab FROM wanted) THEN 'removed' ELSE 'untouched' END AS action,
       lowest_id AS id_period
FROM combined
