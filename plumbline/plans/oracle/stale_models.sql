SELECT l.project_id, l.file_id, l.file_name, s.section, l.exported_at,
  CAST(floor((epoch_us((SELECT run_ts FROM run)) - epoch_us(l.exported_at AT TIME ZONE 'UTC')) / 86400000000) AS BIGINT)
    AS age_days
FROM (SELECT *, row_number() OVER (PARTITION BY project_id, file_name ORDER BY exported_at DESC, file_id DESC) AS rk
      FROM model_files WHERE file_name IS NOT NULL) l
JOIN sections s USING (file_id)
WHERE l.rk = 1 AND l.project_id IN (SELECT project_id FROM active)
  AND epoch_us((SELECT run_ts FROM run)) - epoch_us(l.exported_at AT TIME ZONE 'UTC') > 28 * 86400000000
