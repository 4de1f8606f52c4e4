WITH daily AS (
    SELECT DISTINCT ON (google_place_id, ingest_date) *,
           struct_pack(nom, international_phone_number, rating, price_level) AS tracked
    FROM snapshots ORDER BY file_key
),
changes AS (
    FROM daily QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY google_place_id ORDER BY ingest_date)
)
SELECT google_place_id, (row_number() OVER by_date)::INT AS version, ingest_date AS valid_from,
       lead(ingest_date) OVER by_date AS valid_to, nom, international_phone_number, rating, price_level
FROM changes
WINDOW by_date AS (PARTITION BY google_place_id ORDER BY ingest_date)
