-- The terms that several statements use. Each statement is run with this in front of it.
WITH RECURSIVE
raw_files AS (
    SELECT *,
           try_cast(regexp_extract(file_path, '^raw/' || source || '/(\d{4}-\d\d-\d\d)/[^/]+\.json$', 1) AS DATE)
               AS ingest_date,
           if(ingest_date IS NOT NULL, regexp_extract(file_path, '([^/]+)\.json$', 1), NULL) AS file_key,
           CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS doc
    FROM (SELECT 'page_jaune' AS source, * FROM listing_files UNION ALL SELECT 'API_google', * FROM place_files)
),
listings AS (
    SELECT *, doc ->> 'nom' AS nom, doc ->> 'adresse' AS adresse, try_cast(doc -> 'tel' AS VARCHAR[]) AS tel,
           doc ->> 'description' AS description
    FROM raw_files
    WHERE source = 'page_jaune' AND file_key IS NOT NULL AND nom IS NOT NULL AND adresse IS NOT NULL
),
snapshots AS (
    SELECT *, doc ->> 'name' AS google_place_id, doc ->> '$.displayName.text' AS nom,
           doc ->> 'internationalPhoneNumber' AS international_phone_number, doc ->> 'formattedAddress' AS adresse,
           try_cast(doc ->> 'rating' AS DOUBLE) AS rating, doc ->> 'priceLevel' AS price_level,
           [{'open_day': try_cast(p ->> '$.open.day' AS INT), 'open_hour': try_cast(p ->> '$.open.hour' AS INT),
             'open_minute': try_cast(p ->> '$.open.minute' AS INT), 'close_day': try_cast(p ->> '$.close.day' AS INT),
             'close_hour': try_cast(p ->> '$.close.hour' AS INT),
             'close_minute': try_cast(p ->> '$.close.minute' AS INT)}
            FOR p IN try_cast(doc -> '$.regularOpeningHours.periods' AS JSON[])] AS periods
    FROM raw_files
    WHERE source = 'API_google' AND file_key IS NOT NULL AND google_place_id IS NOT NULL
),
snapshot_flags AS (
    SELECT file_path,
           try_cast(doc ->> 'allowsDogs' AS BOOLEAN) AS allows_dogs,
           try_cast(doc ->> 'delivery' AS BOOLEAN) AS delivery,
           try_cast(doc ->> 'goodForChildren' AS BOOLEAN) AS good_for_children,
           try_cast(doc ->> 'goodForGroups' AS BOOLEAN) AS good_for_groups,
           try_cast(doc ->> 'goodForWatchingSports' AS BOOLEAN) AS good_for_watching_sports,
           try_cast(doc ->> 'outdoorSeating' AS BOOLEAN) AS outdoor_seating,
           try_cast(doc ->> 'reservable' AS BOOLEAN) AS reservable,
           try_cast(doc ->> 'restroom' AS BOOLEAN) AS restroom,
           try_cast(doc ->> 'servesVegetarianFood' AS BOOLEAN) AS serves_vegetarian_food,
           try_cast(doc ->> 'servesBrunch' AS BOOLEAN) AS serves_brunch,
           try_cast(doc ->> 'servesBreakfast' AS BOOLEAN) AS serves_breakfast,
           try_cast(doc ->> 'servesDinner' AS BOOLEAN) AS serves_dinner,
           try_cast(doc ->> 'servesLunch' AS BOOLEAN) AS serves_lunch
    FROM snapshots
),
newest_snapshots AS (
    SELECT DISTINCT ON (google_place_id) * FROM snapshots ORDER BY ingest_date DESC, file_key
),
place_ids AS (
    SELECT google_place_id, min(id_etab) AS id_etab FROM etab GROUP BY ALL
),
establishments AS (
    SELECT *, nullif(regexp_extract(adresse, '(?:^|\D)(\d{5})(?:\D|$)', 1), '') AS area,
           nullif(regexp_replace(international_phone_number, '\D', '', 'g'), '') AS phone
    FROM etab
),
amenities AS (
    FROM (SELECT * FROM (SELECT id_etab FROM etab) LEFT JOIN etab_options USING (id_etab))
    UNPIVOT INCLUDE NULLS (flag FOR amenity IN (COLUMNS(* EXCLUDE id_etab)))
),
remaining_reviews AS (
    SELECT DISTINCT ON (id_etab, author, publish_time) *,
           if(rating BETWEEN 1 AND 5 AND NOT isnan(rating), rating, NULL) AS stars
    FROM reviews ANTI JOIN tombstone ON author = review_key
    ORDER BY id_review
),
calls AS (
    SELECT DISTINCT * FROM service_calls
),
open_minutes AS (
    SELECT DISTINCT id_etab, (opens + unnest(range(minutes))) % 10080 AS minute
    FROM (
        SELECT id_etab, open_day::BIGINT * 1440 + open_hour::BIGINT * 60 + open_minute AS opens,
               close_day::BIGINT * 1440 + close_hour::BIGINT * 60 + close_minute AS closes,
               CASE WHEN close_day BETWEEN 0 AND 6 AND close_hour BETWEEN 0 AND 23 AND close_minute BETWEEN 0 AND 59
                        THEN (closes - opens + 10080) % 10080
                    WHEN opens = 0 AND coalesce(close_day, close_hour, close_minute) IS NULL THEN 10080
               END AS minutes
        FROM opening_period
        WHERE open_day BETWEEN 0 AND 6 AND open_hour BETWEEN 0 AND 23 AND open_minute BETWEEN 0 AND 59
    )
),
located AS (
    SELECT id_etab, radians(latitude) AS north, radians(longitude) AS east
    FROM etab WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
distances AS (
    SELECT a.id_etab, b.id_etab AS neighbour_id,
           2 * 6371000 * asin(sqrt(least(1, sin((b.north - a.north) / 2) ** 2
               + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2))) AS distance_m
    FROM located a JOIN located b ON a.id_etab != b.id_etab
),
identifiers AS (
    SELECT * FROM (UNPIVOT (SELECT id_etab, google_place_id, website_uri, phone FROM establishments)
                   ON google_place_id, website_uri, phone INTO NAME kind VALUE value)
    WHERE value != ''
    QUALIFY kind = 'google_place_id' OR count(*) OVER (PARTITION BY kind, value) <= 5
),
duplicate_links AS (
    SELECT DISTINCT a.id_etab, b.id_etab AS other FROM identifiers a JOIN identifiers b USING (kind, value)
),
duplicate_chains AS (
    SELECT id_etab AS origin, id_etab FROM etab
    UNION
    SELECT origin, other FROM duplicate_chains JOIN duplicate_links USING (id_etab)
),
duplicate_groups AS (
    SELECT id_etab, min(origin) AS group_id FROM duplicate_chains GROUP BY ALL
),
requests AS (
    SELECT 'search' AS kind, call_id, account, requested_at, search_text AS subject, http_status FROM place_searches
    UNION ALL
    SELECT 'details', call_id, account, requested_at, place_id, http_status FROM place_details
),
ordered_requests AS (
    SELECT *, row_number() OVER (PARTITION BY account ORDER BY requested_at, kind = 'details', call_id) AS turn
    FROM requests WHERE account IS NOT NULL
),
-- The counter of each account after each of its requests in turn. Turn 0 is the saved counter.
ledger AS (
    SELECT DISTINCT account, 0::BIGINT AS turn, false AS opens, last_reset AS window_start, true AS admitted,
           coalesce(requests_sent, 0)::BIGINT AS used
    FROM ordered_requests LEFT JOIN quota_counters USING (account)
    UNION ALL
    SELECT r.account, r.turn, coalesce(r.requested_at > l.window_start + INTERVAL 720 HOUR, true) AS is_new,
           if(is_new, r.requested_at, l.window_start), is_new OR l.used < 4000 AS is_admitted,
           if(is_new, 0, l.used) + is_admitted::INT
    FROM ledger l JOIN ordered_requests r ON r.account = l.account AND r.turn = l.turn + 1
)
