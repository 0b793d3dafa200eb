, series AS (
  SELECT project_id, file_name, file_id, exported_at + INTERVAL 168 HOURS AS due_at,
    lead(exported_at) OVER (PARTITION BY project_id, file_name ORDER BY exported_at, file_id) AS arrived_at
  FROM (SELECT DISTINCT * FROM model_files) WHERE file_name IS NOT NULL AND project_id IN (SELECT project_id FROM active))
SELECT project_id, file_name, file_id, due_at, arrived_at FROM series
WHERE coalesce(arrived_at, (SELECT max(exported_at) FROM model_files)) > due_at
