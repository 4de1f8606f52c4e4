SELECT call_id, etab.*, options
FROM calls
JOIN etab ON etab.id_etab = calls.id_etab
LEFT JOIN (SELECT id_etab, struct_pack(*COLUMNS(* EXCLUDE id_etab)) AS options FROM etab_options) o
    ON o.id_etab = etab.id_etab
WHERE route = 'detail'
