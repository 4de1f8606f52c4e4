SELECT *, count(*) OVER (PARTITION BY file_key) AS places_of_key,
       count(*) OVER (PARTITION BY google_place_id) AS keys_of_place,
       row_number() OVER (PARTITION BY file_key ORDER BY n_snapshots DESC, last_date DESC) = 1 AS preferred
FROM (
    SELECT file_key, google_place_id, count(*) AS n_snapshots, max(ingest_date) AS last_date
    FROM snapshots GROUP BY ALL
)
