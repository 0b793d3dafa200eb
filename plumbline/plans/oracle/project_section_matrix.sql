SELECT pf.project_id, pf.section, count(*) AS files, count(DISTINCT pf.file_name) AS distinct_names,
  CAST(coalesce(sum((SELECT count(*) FROM element_instances i WHERE i.file_id = pf.file_id)), 0) AS BIGINT) AS elements,
  max(f.exported_at) AS last_export
FROM pf JOIN model_files f USING (file_id) GROUP BY pf.project_id, pf.section
