SELECT 'projects' AS table_name, CAST((SELECT count(*) FROM projects) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM projects)) AS BIGINT) AS distinct_rows,
  CAST((SELECT count(*) FROM projects) - (SELECT count(*) FROM (SELECT DISTINCT * FROM projects)) AS BIGINT) AS repeated,
  CAST((SELECT count(*) FROM (SELECT project_id FROM (SELECT DISTINCT * FROM projects) GROUP BY ALL HAVING count(*) > 1))
       AS BIGINT) AS key_conflicts
UNION ALL
SELECT 'model_files' AS table_name, CAST((SELECT count(*) FROM model_files) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM model_files)) AS BIGINT) AS distinct_rows,
  CAST((SELECT count(*) FROM model_files) - (SELECT count(*) FROM (SELECT DISTINCT * FROM model_files)) AS BIGINT) AS repeated,
  CAST((SELECT count(*) FROM (SELECT file_id FROM (SELECT DISTINCT * FROM model_files) GROUP BY ALL HAVING count(*) > 1))
       AS BIGINT) AS key_conflicts
UNION ALL
SELECT 'element_instances' AS table_name, CAST((SELECT count(*) FROM element_instances) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM element_instances)) AS BIGINT) AS distinct_rows,
  CAST((SELECT count(*) FROM element_instances) - (SELECT count(*) FROM (SELECT DISTINCT * FROM element_instances)) AS BIGINT) AS repeated,
  CAST((SELECT count(*) FROM (SELECT element_id, file_id FROM (SELECT DISTINCT * FROM element_instances) GROUP BY ALL HAVING count(*) > 1))
       AS BIGINT) AS key_conflicts
UNION ALL
SELECT 'element_types' AS table_name, CAST((SELECT count(*) FROM element_types) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM element_types)) AS BIGINT) AS distinct_rows,
  CAST((SELECT count(*) FROM element_types) - (SELECT count(*) FROM (SELECT DISTINCT * FROM element_types)) AS BIGINT) AS repeated,
  CAST((SELECT count(*) FROM (SELECT file_id, type_id FROM (SELECT DISTINCT * FROM element_types) GROUP BY ALL HAVING count(*) > 1))
       AS BIGINT) AS key_conflicts
UNION ALL
SELECT 'loaded_families' AS table_name, CAST((SELECT count(*) FROM loaded_families) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM loaded_families)) AS BIGINT) AS distinct_rows,
  CAST((SELECT count(*) FROM loaded_families) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loaded_families)) AS BIGINT) AS repeated,
  CAST((SELECT count(*) FROM (SELECT file_id, revit_family_id FROM (SELECT DISTINCT * FROM loaded_families) GROUP BY ALL HAVING count(*) > 1))
       AS BIGINT) AS key_conflicts
UNION ALL
SELECT 'instance_values' AS table_name, CAST((SELECT count(*) FROM instance_values) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM instance_values)) AS BIGINT) AS distinct_rows,
  CAST((SELECT count(*) FROM instance_values) - (SELECT count(*) FROM (SELECT DISTINCT * FROM instance_values)) AS BIGINT) AS repeated,
  CAST((SELECT count(*) FROM (SELECT element_id, file_id, parameter_id FROM (SELECT DISTINCT * FROM instance_values) GROUP BY ALL HAVING count(*) > 1))
       AS BIGINT) AS key_conflicts
UNION ALL
SELECT 'type_values' AS table_name, CAST((SELECT count(*) FROM type_values) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM type_values)) AS BIGINT) AS distinct_rows,
  CAST((SELECT count(*) FROM type_values) - (SELECT count(*) FROM (SELECT DISTINCT * FROM type_values)) AS BIGINT) AS repeated,
  CAST((SELECT count(*) FROM (SELECT element_id, file_id, parameter_id FROM (SELECT DISTINCT * FROM type_values) GROUP BY ALL HAVING count(*) > 1))
       AS BIGINT) AS key_conflicts
UNION ALL
SELECT 'parameter_defs' AS table_name, CAST((SELECT count(*) FROM parameter_defs) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM parameter_defs)) AS BIGINT) AS distinct_rows,
  CAST((SELECT count(*) FROM parameter_defs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM parameter_defs)) AS BIGINT) AS repeated,
  CAST((SELECT count(*) FROM (SELECT file_id, parameter_id FROM (SELECT DISTINCT * FROM parameter_defs) GROUP BY ALL HAVING count(*) > 1))
       AS BIGINT) AS key_conflicts
UNION ALL
SELECT 'categories' AS table_name, CAST((SELECT count(*) FROM categories) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM categories)) AS BIGINT) AS distinct_rows,
  CAST((SELECT count(*) FROM categories) - (SELECT count(*) FROM (SELECT DISTINCT * FROM categories)) AS BIGINT) AS repeated,
  CAST((SELECT count(*) FROM (SELECT category_id FROM (SELECT DISTINCT * FROM categories) GROUP BY ALL HAVING count(*) > 1))
       AS BIGINT) AS key_conflicts
UNION ALL
SELECT 'family_registry' AS table_name, CAST((SELECT count(*) FROM family_registry) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM family_registry)) AS BIGINT) AS distinct_rows,
  CAST((SELECT count(*) FROM family_registry) - (SELECT count(*) FROM (SELECT DISTINCT * FROM family_registry)) AS BIGINT) AS repeated,
  CAST((SELECT count(*) FROM (SELECT family_id, family_version_id FROM (SELECT DISTINCT * FROM family_registry) GROUP BY ALL HAVING count(*) > 1))
       AS BIGINT) AS key_conflicts
UNION ALL
SELECT 'shared_parameter_lines' AS table_name, CAST((SELECT count(*) FROM shared_parameter_lines) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM shared_parameter_lines)) AS BIGINT) AS distinct_rows,
  CAST((SELECT count(*) FROM shared_parameter_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shared_parameter_lines)) AS BIGINT) AS repeated,
  CAST((SELECT count(*) FROM (SELECT line_no FROM (SELECT DISTINCT * FROM shared_parameter_lines) GROUP BY ALL HAVING count(*) > 1))
       AS BIGINT) AS key_conflicts
UNION ALL
SELECT 'workbook_cells' AS table_name, CAST((SELECT count(*) FROM workbook_cells) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM workbook_cells)) AS BIGINT) AS distinct_rows,
  CAST((SELECT count(*) FROM workbook_cells) - (SELECT count(*) FROM (SELECT DISTINCT * FROM workbook_cells)) AS BIGINT) AS repeated,
  CAST((SELECT count(*) FROM (SELECT book, col_name, row_no, sheet FROM (SELECT DISTINCT * FROM workbook_cells) GROUP BY ALL HAVING count(*) > 1))
       AS BIGINT) AS key_conflicts
