SELECT account, window_start, count(*) FILTER (admitted) AS n_admitted, count(*) FILTER (NOT admitted) AS n_denied,
       max(used) AS used, min(requested_at) FILTER (NOT admitted) AS first_denied_at
FROM ordered_requests JOIN ledger USING (account, turn)
GROUP BY ALL
