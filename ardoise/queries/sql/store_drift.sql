WITH offered AS (
    SELECT google_place_id, nom, international_phone_number, adresse, doc ->> 'websiteUri' AS website_uri,
           (doc ->> '$.location.latitude')::DOUBLE AS latitude, (doc ->> '$.location.longitude')::DOUBLE AS longitude,
           rating, price_level,
           try_cast(regexp_extract(doc ->> '$.priceRange.startPrice.units', '^-?\d+(\.\d+)?$') AS DOUBLE)
               AS start_price,
           try_cast(regexp_extract(doc ->> '$.priceRange.endPrice.units', '^-?\d+(\.\d+)?$') AS DOUBLE) AS end_price,
           doc ->> '$.editorialSummary.text' AS editorial_summary_text
    FROM newest_snapshots
),
offered_cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM offered)
    UNPIVOT INCLUDE NULLS (newest FOR column_name IN (COLUMNS(* EXCLUDE google_place_id)))
),
stored_cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM etab)
    UNPIVOT INCLUDE NULLS (held FOR column_name IN (COLUMNS(* EXCLUDE google_place_id)))
)
SELECT column_name, count(*) FILTER (held IS NOT DISTINCT FROM newest) AS n_same,
       count(*) FILTER (held != newest) AS n_changed, count(newest) FILTER (held IS NULL) AS n_gained,
       count(held) FILTER (newest IS NULL) AS n_lost
FROM stored_cells JOIN offered_cells USING (google_place_id, column_name)
GROUP BY ALL
