SELECT l.project_id, l.name, count(DISTINCT l.file_id) AS files,
  count(DISTINCT l.file_id) FILTER (WHERE l.section IS DISTINCT FROM 'РФ') AS working_files,
  count(DISTINCT l.benchmark) AS distinct_elevations, min(l.benchmark) AS min_mm, max(l.benchmark) AS max_mm,
  min(l.benchmark) FILTER (WHERE l.section = 'РФ') AS master_mm, bool_or(coalesce(l.section = 'РФ', false)) AS in_master
FROM lv l WHERE l.name IS NOT NULL AND l.project_id NOT IN (SELECT project_id FROM rejected)
GROUP BY l.project_id, l.name
