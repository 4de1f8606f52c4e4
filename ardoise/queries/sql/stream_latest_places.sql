SELECT google_place_id, ingest_date, file_key, nom, international_phone_number, adresse, rating, price_level,
       n_snapshots, first_date
FROM newest_snapshots
JOIN (SELECT google_place_id, count(*) AS n_snapshots, min(ingest_date) AS first_date FROM snapshots GROUP BY ALL)
    USING (google_place_id)
