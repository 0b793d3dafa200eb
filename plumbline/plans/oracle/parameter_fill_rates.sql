SELECT e.project_id, e.category_name, v.parameter_name, c.elements,
  count(DISTINCT (e.file_id, e.element_id)) FILTER (WHERE v.value IS NOT NULL
    AND regexp_replace(v.value, '^\s+|\s+$', '', 'g') <> '') AS filled,
  (count(DISTINCT (e.file_id, e.element_id)) FILTER (WHERE v.value IS NOT NULL
    AND regexp_replace(v.value, '^\s+|\s+$', '', 'g') <> '')) / c.elements AS fill_rate
FROM (SELECT DISTINCT project_id, file_id, element_id, category_name FROM elc WHERE filtration) e
JOIN nv v ON v.file_id = e.file_id AND v.element_id = e.element_id AND v.parameter_name IS NOT NULL
JOIN (SELECT project_id, category_name, count(*) AS elements
      FROM (SELECT DISTINCT project_id, file_id, element_id, category_name FROM elc WHERE filtration) GROUP BY ALL) c
  ON c.project_id = e.project_id AND c.category_name IS NOT DISTINCT FROM e.category_name
GROUP BY e.project_id, e.category_name, v.parameter_name, c.elements
