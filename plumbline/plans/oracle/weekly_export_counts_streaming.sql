SELECT project_id, date_trunc('week', exported_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS week_start,
  count(*) AS exports, count(DISTINCT file_name) AS distinct_names
FROM model_files GROUP BY ALL
