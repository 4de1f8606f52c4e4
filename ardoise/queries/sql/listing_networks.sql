WITH RECURSIVE
phones AS (SELECT DISTINCT file_key, regexp_replace(unnest(tel), '\D', '', 'g') AS value FROM listings),
ties AS (
    SELECT file_key, 'phone' AS kind, value FROM phones WHERE value != ''
    QUALIFY count(*) OVER (PARTITION BY value) <= 10
    UNION
    SELECT file_key, 'place', google_place_id FROM snapshots
),
links AS MATERIALIZED (SELECT DISTINCT a.file_key, b.file_key AS other FROM ties a JOIN ties b USING (kind, value)),
chains AS (
    SELECT file_key AS origin, file_key FROM (SELECT file_key FROM listings UNION SELECT file_key FROM snapshots)
    UNION
    SELECT origin, other FROM chains JOIN links USING (file_key) WHERE other > origin
),
members AS (SELECT file_key, min(origin) AS network_key FROM chains GROUP BY ALL),
sizes AS (
    SELECT network_key, count(DISTINCT file_key) AS n_keys, count(DISTINCT google_place_id) AS n_places
    FROM members LEFT JOIN snapshots USING (file_key)
    GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (network_key)
