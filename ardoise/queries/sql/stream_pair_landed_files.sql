SELECT coalesce(l.ingest_date, s.ingest_date) AS ingest_date, coalesce(l.file_key, s.file_key) AS file_key,
       CASE WHEN s.file_key IS NULL THEN 'listing_only' WHEN l.file_key IS NULL THEN 'place_only' ELSE 'paired' END
           AS state,
       description, google_place_id
FROM listings l
FULL JOIN snapshots s ON s.ingest_date = l.ingest_date AND s.file_key = l.file_key
    AND s.landed_at BETWEEN l.landed_at - INTERVAL 24 HOUR AND l.landed_at + INTERVAL 24 HOUR
