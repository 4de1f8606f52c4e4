WITH documents AS (
    SELECT source, ingest_date, doc, ['nom', 'adresse', 'tel', 'description'] AS declared_fields FROM listings
    UNION ALL
    SELECT source, ingest_date, doc,
           ['name', 'internationalPhoneNumber', 'formattedAddress', 'websiteUri', 'location', 'rating', 'priceLevel',
            'priceRange', 'editorialSummary', 'displayName', 'allowsDogs', 'delivery', 'goodForChildren',
            'goodForGroups', 'goodForWatchingSports', 'outdoorSeating', 'reservable', 'restroom',
            'servesVegetarianFood', 'servesBrunch', 'servesBreakfast', 'servesDinner', 'servesLunch', 'reviews',
            'regularOpeningHours']
    FROM snapshots
),
counted AS (SELECT *, count(*) OVER (PARTITION BY source, ingest_date) AS n_documents FROM documents),
fields AS (SELECT *, unnest(json_keys(doc)) AS field, unnest(json_type(doc, '$.*')) AS kind FROM counted)
SELECT source, ingest_date, field, count(*) AS n_present, count(*) FILTER (kind = 'NULL') AS n_null, n_documents,
       list_contains(declared_fields, field) AS declared,
       min(ingest_date) OVER (PARTITION BY source, field) AS first_seen
FROM fields
GROUP BY source, ingest_date, field, n_documents, declared_fields
