WITH RECURSIVE
near AS MATERIALIZED (SELECT id_etab, neighbour_id FROM distances WHERE distance_m <= 200),
cores AS MATERIALIZED (SELECT id_etab FROM near GROUP BY ALL HAVING count(*) >= 3),
from_cores AS MATERIALIZED (SELECT * FROM near SEMI JOIN cores USING (id_etab)),
chains AS (
    SELECT id_etab AS origin, id_etab FROM cores
    UNION
    SELECT origin, neighbour_id FROM chains JOIN from_cores USING (id_etab)
)
SELECT id_etab,
       CASE WHEN id_etab IN (FROM cores) THEN 'core' WHEN district_id IS NULL THEN 'alone' ELSE 'border' END AS role,
       district_id
FROM located LEFT JOIN (SELECT id_etab, min(origin) AS district_id FROM chains GROUP BY ALL) USING (id_etab)
