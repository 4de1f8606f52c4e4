WITH flags AS (
    SELECT group_id, amenity, arg_min(flag, id_etab) AS flag
    FROM duplicate_groups JOIN amenities USING (id_etab) SEMI JOIN etab_options USING (id_etab)
    GROUP BY ALL
),
moved_reviews AS (SELECT DISTINCT group_id, author, publish_time FROM duplicate_groups JOIN reviews USING (id_etab)),
moved_periods AS (
    SELECT DISTINCT group_id, open_day, open_hour, open_minute, close_day, close_hour, close_minute
    FROM duplicate_groups JOIN opening_period USING (id_etab)
),
-- arg_min passes over null values.
merged AS (
    SELECT group_id AS id_etab, count(*) AS n_merged,
           arg_min(COLUMNS(['nom', 'international_phone_number']), etab.id_etab),
           arg_min(website_uri, etab.id_etab) AS website_uri, arg_min(description, etab.id_etab) AS description
    FROM duplicate_groups JOIN etab USING (id_etab)
    GROUP BY group_id
)
SELECT *,
       (SELECT sum(coalesce(flag, false)::INT)::INT FROM flags WHERE group_id = id_etab) AS n_true_flags,
       (SELECT count(*) FROM moved_reviews WHERE group_id = id_etab) AS n_reviews,
       (SELECT count(*) FROM moved_periods WHERE group_id = id_etab) AS n_periods
FROM merged
