WITH RECURSIVE
sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM duplicate_groups),
walks AS (
    SELECT id_etab, group_size, 0 AS hops FROM sized WHERE id_etab = group_id
    UNION
    SELECT other, group_size, hops + 1 FROM walks JOIN duplicate_links USING (id_etab) WHERE hops + 1 < group_size
)
SELECT * FROM sized JOIN (SELECT id_etab, min(hops) AS hops FROM walks GROUP BY ALL) USING (id_etab)
