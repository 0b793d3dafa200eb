SELECT c AS "check", f.project_id, CAST(count(*) AS BIGINT) AS failing_rows FROM (
  SELECT 'file' AS c, file_id FROM element_instances WHERE file_id NOT IN (SELECT file_id FROM model_files)
  UNION ALL SELECT 'file', file_id FROM element_types WHERE file_id NOT IN (SELECT file_id FROM model_files)
  UNION ALL SELECT 'file', file_id FROM loaded_families WHERE file_id NOT IN (SELECT file_id FROM model_files)
  UNION ALL SELECT 'file', file_id FROM instance_values WHERE file_id NOT IN (SELECT file_id FROM model_files)
  UNION ALL SELECT 'file', file_id FROM type_values WHERE file_id NOT IN (SELECT file_id FROM model_files)
  UNION ALL SELECT 'file', file_id FROM parameter_defs WHERE file_id NOT IN (SELECT file_id FROM model_files)
  UNION ALL SELECT 'type', i.file_id FROM element_instances i WHERE i.type_id <> -1 AND NOT EXISTS (
    SELECT 1 FROM element_types t WHERE t.file_id = i.file_id AND t.type_id = i.type_id)
  UNION ALL SELECT 'family', i.file_id FROM element_instances i WHERE i.revit_family_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM loaded_families l WHERE l.file_id = i.file_id AND l.revit_family_id = i.revit_family_id)
  UNION ALL SELECT 'category', i.file_id FROM element_instances i WHERE i.category_id IS NOT NULL
    AND i.category_id NOT IN (SELECT category_id FROM categories)
  UNION ALL SELECT 'element', v.file_id FROM instance_values v WHERE NOT EXISTS (
    SELECT 1 FROM element_instances i WHERE i.file_id = v.file_id AND i.element_id = v.element_id)
  UNION ALL SELECT 'type_value', v.file_id FROM type_values v WHERE NOT EXISTS (
    SELECT 1 FROM element_types t WHERE t.file_id = v.file_id AND t.type_id = v.element_id)
  UNION ALL SELECT 'parameter', v.file_id FROM instance_values v WHERE NOT EXISTS (
    SELECT 1 FROM parameter_defs d WHERE d.file_id = v.file_id AND d.parameter_id = v.parameter_id)
  UNION ALL SELECT 'parameter', v.file_id FROM type_values v WHERE NOT EXISTS (
    SELECT 1 FROM parameter_defs d WHERE d.file_id = v.file_id AND d.parameter_id = v.parameter_id)
) x LEFT JOIN model_files f USING (file_id)
GROUP BY c, f.project_id
