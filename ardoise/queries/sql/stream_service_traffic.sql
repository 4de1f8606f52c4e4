SELECT date_trunc('hour', received_at) AS hour_start, route, count(*) AS n_calls,
       count(DISTINCT calls.id_etab) AS n_establishments, count(calls.id_etab) - count(etab.id_etab) AS n_unknown
FROM calls LEFT JOIN etab ON etab.id_etab = calls.id_etab
GROUP BY ALL
