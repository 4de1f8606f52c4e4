WITH asked AS (
    SELECT call_id, id_etab, dayofweek(received_at) * 1440 + hour(received_at) * 60 + minute(received_at) AS minute
    FROM calls WHERE route = 'hours'
),
-- The state changes at a minute if either it or the one before is open, but not both.
changes AS (
    SELECT id_etab, changes_at
    FROM (SELECT id_etab, unnest([minute, (minute + 1) % 10080]) AS changes_at FROM open_minutes)
    GROUP BY ALL HAVING count(*) = 1
)
SELECT call_id, id_etab,
       CASE WHEN EXISTS (FROM open_minutes o WHERE o.id_etab = asked.id_etab)
            THEN EXISTS (FROM open_minutes o WHERE o.id_etab = asked.id_etab AND o.minute = asked.minute)
       END AS is_open,
       (SELECT min((changes_at - minute + 10079) % 10080 + 1)::INT FROM changes c WHERE c.id_etab = asked.id_etab)
           AS minutes_to_change
FROM asked
