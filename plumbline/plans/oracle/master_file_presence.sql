SELECT a.project_id,
  CAST((SELECT count(*) FROM pf WHERE pf.project_id = a.project_id AND section = 'РФ') AS BIGINT) AS master_files,
  CAST((SELECT count(*) FROM coord c WHERE c.project_id = a.project_id AND type_file = 'Разбивочный файл') AS BIGINT)
    AS master_base_points,
  (SELECT count(*) FROM coord c WHERE c.project_id = a.project_id AND type_file = 'Разбивочный файл') = 1
    AS coordinate_check_on,
  CAST((SELECT count(*) FROM lv WHERE lv.project_id = a.project_id AND section = 'РФ') AS BIGINT) AS master_levels
FROM active a
