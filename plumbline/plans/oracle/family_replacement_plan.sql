, bad AS (
  SELECT project_id, section, file_id, family_name, family_id, family_version_id, status_family, count(DISTINCT element_id) AS instances
  FROM fam_rows
  WHERE status_family NOT IN ('Исключить', 'Модель в контексте', 'Семейство загружаемое', 'Семейство системное')
    AND project_id NOT IN (SELECT project_id FROM rejected) GROUP BY ALL),
-- A copy's root: the shortest beginning from which on every beginning of the name is a name of the project.
roots AS (
  SELECT project_id, family_name, substr(family_name, 1, CAST(list_max(list_filter(range(0, length(family_name)),
    lambda n: n = 0 OR NOT list_contains(names, substr(family_name, 1, n)))) AS BIGINT) + 1) AS root
  FROM fnames JOIN (SELECT project_id, list(family_name) AS names FROM fnames GROUP BY ALL) USING (project_id)),
options AS (
  SELECT b.*, r.family_name AS new_family_name, r.family_id AS new_family_id, r.family_version_id AS new_family_version_id, r.version_num,
    CASE WHEN r.family_id = b.family_id THEN 'id' WHEN r.family_name = b.family_name THEN 'name' WHEN r.family_name IS NOT NULL THEN 'copy' END AS matched_by
  FROM bad b LEFT JOIN roots o ON o.project_id = b.project_id AND o.family_name = b.family_name
  LEFT JOIN freg r ON r.status = 'Разрешено' AND r.family_name IS NOT NULL
    AND (r.family_id = b.family_id OR r.family_name = b.family_name OR (o.root <> b.family_name AND r.family_name = o.root)))
SELECT * EXCLUDE (version_num, rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY file_id, family_name, family_id, family_version_id, status_family
    ORDER BY CASE matched_by WHEN 'id' THEN 1 WHEN 'name' THEN 2 ELSE 3 END, version_num DESC NULLS LAST,
      new_family_id DESC NULLS LAST, new_family_version_id DESC NULLS LAST, new_family_name DESC) AS rk
  FROM options) WHERE rk = 1
