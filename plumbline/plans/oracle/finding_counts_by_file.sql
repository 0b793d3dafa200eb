SELECT s.project_id, s.file_id, s.section,
  CAST((SELECT count(*) FROM coord c WHERE c.file_id = s.file_id AND presence_of_errors = 'Присутствуют') AS BIGINT)
    AS coordinate_errors,
  CAST((SELECT count(*) FROM link_find l WHERE l.file_id = s.file_id AND status = 'Учитывается') AS BIGINT) AS link_errors,
  coalesce((SELECT max(type_error) FROM view_find v WHERE v.file_id = s.file_id), '') AS view_error,
  CAST((SELECT count(*) FROM not_in_master n WHERE n.file_id = s.file_id) AS BIGINT) AS levels_missing,
  CAST((SELECT count(*) FROM mismatch m WHERE m.file_id = s.file_id AND verdict IS NOT NULL) AS BIGINT) AS level_mismatches,
  CAST((SELECT count(*) FROM dup_elev d WHERE d.file_id = s.file_id) AS BIGINT) AS duplicate_elevations,
  CAST((SELECT count(*) FROM dup_params d WHERE d.file_id = s.file_id AND fact_verification) AS BIGINT)
    AS duplicate_parameter_names
FROM scored_pf s
