WITH places AS (
    SELECT google_place_id, max(ingest_date) AS last_seen, count(DISTINCT call_id) AS n_views
    FROM etab
    LEFT JOIN (SELECT DISTINCT google_place_id, ingest_date FROM snapshots) USING (google_place_id)
    LEFT JOIN calls ON calls.id_etab = etab.id_etab AND route IN ('detail', 'hours', 'reviews')
    WHERE google_place_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER queue AS position, (row_number() OVER queue - 1) // 2000 + 1 AS batch
FROM places
WINDOW queue AS (ORDER BY last_seen NULLS FIRST, n_views DESC, google_place_id)
