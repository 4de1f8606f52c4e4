SELECT source, ingest_date, count(*) AS n_files, coalesce(sum(strlen(body)), 0)::BIGINT AS n_bytes,
       count(*) FILTER (ingest_date = first_date) AS n_new_keys,
       count(*) FILTER (landed_at::DATE > ingest_date) AS n_late
FROM (SELECT *, min(ingest_date) OVER (PARTITION BY source, file_key) AS first_date FROM raw_files)
GROUP BY source, ingest_date
