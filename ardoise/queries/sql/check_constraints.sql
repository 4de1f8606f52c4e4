WITH cells AS (
    SELECT 'etab' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM etab)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'reviews', * FROM (SELECT COLUMNS(*)::VARCHAR FROM reviews)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'opening_period', * FROM (SELECT COLUMNS(*)::VARCHAR FROM opening_period)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'etab_options', 'id_etab', id_etab::VARCHAR FROM etab_options
    UNION ALL SELECT 'tombstone', 'review_key', review_key FROM tombstone
),
judged AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name, value) > 1 AS repeated,
           value IS NOT NULL AND value NOT IN (SELECT id_etab::VARCHAR FROM etab) AS unknown_id
    FROM cells
),
rules (table_name, column_name, rule, bound) AS (VALUES
    ('etab', 'id_etab', 'primary_key', NULL), ('etab_options', 'id_etab', 'primary_key', NULL),
    ('reviews', 'id_review', 'primary_key', NULL), ('opening_period', 'id_period', 'primary_key', NULL),
    ('tombstone', 'review_key', 'primary_key', NULL), ('etab', 'google_place_id', 'unique', NULL),
    ('etab_options', 'id_etab', 'foreign_key', NULL), ('reviews', 'id_etab', 'foreign_key', NULL),
    ('opening_period', 'id_etab', 'foreign_key', NULL),
    ('etab', 'nom', 'length', 255), ('etab', 'international_phone_number', 'length', 30),
    ('etab', 'price_level', 'length', 30), ('etab', 'google_place_id', 'length', 255),
    ('reviews', 'original_language_code', 'length', 10), ('reviews', 'publish_time', 'length', 50),
    ('reviews', 'relative_publish_time_description', 'length', 100), ('reviews', 'author', 'length', 255)
)
SELECT table_name, column_name, rule,
       count(*) FILTER (CASE rule WHEN 'primary_key' THEN repeated OR (value IS NULL AND repeated IS NOT NULL)
                                  WHEN 'unique' THEN repeated AND value IS NOT NULL
                                  WHEN 'foreign_key' THEN unknown_id
                                  ELSE length(value) > bound END) AS violations
FROM rules LEFT JOIN judged USING (table_name, column_name)
GROUP BY table_name, column_name, rule
