SELECT file_id, file_name, strlen(content) AS n_bytes FROM landing_files
