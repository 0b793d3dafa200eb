SELECT e.project_id, pf.section, e.category_name, count(DISTINCT (e.file_id, e.element_id)) AS elements,
  count(DISTINCT (e.file_id, e.element_id)) FILTER (WHERE e.filtration) AS counted,
  count(DISTINCT e.family_name) AS families
FROM elc e JOIN pf USING (file_id) GROUP BY ALL
