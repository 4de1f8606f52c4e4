WITH stating AS (FROM snapshot_flags WHERE list_count([*COLUMNS(* EXCLUDE file_path)]) > 0),
offered AS (
    SELECT DISTINCT ON (id_etab) id_etab, stating.* EXCLUDE file_path
    FROM stating JOIN snapshots USING (file_path) JOIN place_ids USING (google_place_id)
    ORDER BY ingest_date DESC, file_key
)
SELECT *, false AS is_new FROM etab_options
UNION ALL
SELECT *, true FROM offered ANTI JOIN etab_options USING (id_etab)
