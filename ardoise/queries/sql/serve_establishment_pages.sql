WITH pages AS (
    SELECT call_id, coalesce(page_skip, 0)::BIGINT AS passed, coalesce(page_limit, 100)::BIGINT AS size
    FROM calls WHERE route = 'list' AND passed >= 0 AND size >= 0
),
numbered AS (SELECT *, row_number() OVER (ORDER BY id_etab) AS nth FROM etab)
SELECT call_id, (nth - passed)::INT AS pos, id_etab, nom, adresse, rating
FROM pages JOIN numbered ON nth > passed AND nth <= passed + size
