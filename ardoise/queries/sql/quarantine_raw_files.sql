SELECT source, file_path,
       CASE WHEN file_key IS NULL THEN 'bad_path'
            WHEN NOT regexp_matches(coalesce(body, ''), '[^\t-\r\x{85}\p{Z}]') THEN 'empty'
            WHEN doc IS NULL THEN 'not_an_object'
            ELSE 'missing_field' END AS reason
FROM raw_files ANTI JOIN listings USING (source, file_path) ANTI JOIN snapshots USING (source, file_path)
