SELECT file_path, ingest_date, file_key, google_place_id, nom, international_phone_number, adresse,
       doc ->> 'websiteUri' AS website_uri, (doc ->> '$.location.latitude')::DOUBLE AS latitude,
       (doc ->> '$.location.longitude')::DOUBLE AS longitude, rating, price_level,
       doc ->> '$.priceRange.startPrice.units' AS start_units, doc ->> '$.priceRange.endPrice.units' AS end_units,
       doc ->> '$.editorialSummary.text' AS editorial_summary_text, snapshot_flags.* EXCLUDE file_path,
       [{'language_code': r ->> '$.originalText.languageCode', 'text': r ->> '$.originalText.text',
         'publish_time': r ->> 'publishTime', 'rating': (r ->> 'rating')::DOUBLE,
         'relative_time': r ->> 'relativePublishTimeDescription',
         'author_name': r ->> '$.authorAttribution.displayName'}
        FOR r IN (doc -> 'reviews')::JSON[]] AS reviews,
       periods
FROM snapshots JOIN snapshot_flags USING (file_path)
