SELECT v.project_id, v.file_name, v.file_id, v.prev_file_id,
  CAST(a.elements AS BIGINT) AS elements, CAST(b.elements AS BIGINT) AS prev_elements,
  CAST(a.elements - b.elements AS BIGINT) AS delta_elements,
  CAST(a.value_rows AS BIGINT) AS value_rows, CAST(b.value_rows AS BIGINT) AS prev_value_rows,
  CAST(a.value_rows - b.value_rows AS BIGINT) AS delta_value_rows
FROM (SELECT project_id, file_name, file_id,
        lag(file_id) OVER (PARTITION BY project_id, file_name ORDER BY exported_at, file_id) AS prev_file_id
      FROM model_files WHERE file_name IS NOT NULL) v
JOIN (SELECT f.file_id, (SELECT count(DISTINCT element_id) FROM element_instances i WHERE i.file_id = f.file_id) AS elements,
        (SELECT count(*) FROM instance_values i WHERE i.file_id = f.file_id) AS value_rows FROM model_files f) a
  ON a.file_id = v.file_id
JOIN (SELECT f.file_id, (SELECT count(DISTINCT element_id) FROM element_instances i WHERE i.file_id = f.file_id) AS elements,
        (SELECT count(*) FROM instance_values i WHERE i.file_id = f.file_id) AS value_rows FROM model_files f) b
  ON b.file_id = v.prev_file_id
