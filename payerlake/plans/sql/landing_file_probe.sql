SELECT file_id, batch_date, entity, source_file, strlen(file_text) AS file_size_bytes,
       file_text IS NOT NULL AS has_landed
FROM landing_files
