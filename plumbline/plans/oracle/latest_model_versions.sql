SELECT project_id, file_name, file_id, exported_at, versions, previous_file_id FROM (
  SELECT *, count(*) OVER (PARTITION BY project_id, file_name) AS versions,
    row_number() OVER (PARTITION BY project_id, file_name ORDER BY exported_at DESC, file_id DESC) AS rk,
    lead(file_id) OVER (PARTITION BY project_id, file_name ORDER BY exported_at DESC, file_id DESC) AS previous_file_id
  FROM model_files WHERE file_name IS NOT NULL) WHERE rk = 1
