SELECT call_id, opening_period.*
FROM calls JOIN opening_period ON opening_period.id_etab = calls.id_etab
WHERE route = 'hours'
