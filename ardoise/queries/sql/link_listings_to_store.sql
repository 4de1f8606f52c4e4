WITH newest AS (SELECT DISTINCT ON (file_key) * FROM listings ORDER BY ingest_date DESC),
named AS (
    SELECT file_key, id_etab, nullif(regexp_extract(adresse, '(?:^|\D)(\d{5})(?:\D|$)', 1), '') AS area,
           regexp_extract(regexp_replace(lower(nom), '[^\p{L}\p{N}_\t-\r\x{85}\p{Z}]', '', 'g'),
                          '(?s)[\p{L}\p{N}_](.*[\p{L}\p{N}_])?') AS plain
    FROM (FROM newest UNION ALL BY NAME FROM etab)
    WHERE plain != ''
),
matches AS (
    SELECT file_key, 'phone' AS match_rule, id_etab
    FROM (SELECT file_key, regexp_replace(unnest(tel), '\D', '', 'g') AS phone FROM newest)
    JOIN establishments USING (phone)
    UNION
    SELECT l.file_key, 'name', e.id_etab
    FROM named l JOIN named e ON l.area = e.area AND (contains(l.plain, e.plain) OR contains(e.plain, l.plain))
    WHERE l.file_key IS NOT NULL AND e.id_etab IS NOT NULL
    UNION
    SELECT file_key, 'none', NULL FROM newest
)
SELECT DISTINCT ON (file_key) *
FROM (SELECT file_key, match_rule, count(id_etab) AS n_matches, min(id_etab) AS id_etab FROM matches GROUP BY ALL)
ORDER BY list_position(['phone', 'name', 'none'], match_rule)
