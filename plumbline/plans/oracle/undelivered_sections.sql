, pa AS (
  SELECT
    max(CASE WHEN col_name = 'Название объекта' THEN value END) AS object_name,
    max(CASE WHEN col_name = 'Краткое наименование' THEN value END) AS short_name,
    max(CASE WHEN col_name = 'Класс жилья' THEN value END) AS housing_class,
    max(CASE WHEN col_name = 'Регион' THEN value END) AS region,
    max(CASE WHEN col_name = 'Ответственный' THEN value END) AS coordinator,
    max(CASE WHEN col_name = 'АР' THEN value END) AS ar, max(CASE WHEN col_name = 'КР' THEN value END) AS kr,
    max(CASE WHEN col_name = 'ОВ' THEN value END) AS ov, max(CASE WHEN col_name = 'ВК' THEN value END) AS vk,
    max(CASE WHEN col_name = 'ЭОМ' THEN value END) AS eom, max(CASE WHEN col_name = 'СС' THEN value END) AS ss,
    max(CASE WHEN col_name = 'Код проекта ПМ' THEN value END) AS pm_code
  FROM workbook_cells WHERE book = 'Распределение по проектам' AND sheet = 'Сводная таблица' GROUP BY row_no),
pm AS (
  SELECT p.project_id, pa.*,
    row_number() OVER (PARTITION BY p.project_id ORDER BY pa.pm_code NULLS LAST, pa.object_name NULLS FIRST) AS rk
  FROM projects p
  JOIN pa ON pa.short_name = 'П' || regexp_split_to_array(trim(p.name), '\s+')[-1])
SELECT m.project_id, s.section, s.owner, m.coordinator
FROM pm m JOIN active USING (project_id), unnest([
  {'section': 'АР', 'owner': m.ar}, {'section': 'КР', 'owner': m.kr}, {'section': 'ОВ', 'owner': m.ov},
  {'section': 'ВК', 'owner': m.vk}, {'section': 'ЭОМ', 'owner': m.eom}, {'section': 'СС', 'owner': m.ss}]) AS u(s)
WHERE m.rk = 1 AND regexp_matches(s.owner, '\S')
  AND NOT EXISTS (SELECT 1 FROM pf WHERE pf.project_id = m.project_id AND pf.section = s.section)
