SELECT file_path, ingest_date, file_key, nom, adresse, tel, description FROM listings
