SELECT d.project_id, d.file_id, d.parameter_id, min(d.parameter_name) AS parameter_name,
  CAST(coalesce(any_value(c.value_rows), 0) AS BIGINT) AS value_rows,
  CAST(coalesce(any_value(c.filled_rows), 0) AS BIGINT) AS filled_rows
FROM pdef d LEFT JOIN (
  SELECT file_id, parameter_id, count(*) AS value_rows,
    count(*) FILTER (WHERE value IS NOT NULL AND regexp_replace(value, '^\s+|\s+$', '', 'g') <> '') AS filled_rows
  FROM rv GROUP BY ALL) c USING (file_id, parameter_id)
GROUP BY d.project_id, d.file_id, d.parameter_id
