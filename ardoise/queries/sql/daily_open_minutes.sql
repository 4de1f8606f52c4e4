WITH minutes AS (
    SELECT id_etab, minute // 1440 AS day, minute % 1440 AS of_day,
           minute - row_number() OVER (PARTITION BY id_etab ORDER BY minute) AS stretch
    FROM open_minutes SEMI JOIN etab USING (id_etab)
),
days AS (SELECT id_etab, unnest(range(7)) AS day FROM (SELECT DISTINCT id_etab FROM minutes))
SELECT id_etab, day::INT AS day, count(of_day)::INT AS open_minutes, count(DISTINCT stretch)::INT AS n_stretches,
       min(of_day)::INT AS first_open, (max(of_day) + 1)::INT AS last_close
FROM days LEFT JOIN minutes USING (id_etab, day)
GROUP BY id_etab, day
