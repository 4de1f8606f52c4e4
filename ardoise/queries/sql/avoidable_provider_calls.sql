SELECT account, requested_at::DATE AS day, kind, count(*) AS n_calls,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS n_failed,
       count(*) FILTER (avoidable) AS n_avoidable
FROM (
    SELECT *, EXISTS (
        FROM requests held
        WHERE held.kind = r.kind AND held.subject = r.subject AND held.http_status = 200
          AND (held.requested_at, held.call_id) < (r.requested_at, r.call_id)
          AND held.requested_at + INTERVAL 720 HOUR >= r.requested_at
    ) AS avoidable
    FROM requests r
)
GROUP BY ALL
