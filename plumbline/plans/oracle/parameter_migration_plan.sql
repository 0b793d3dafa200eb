, odd AS (
  SELECT DISTINCT project_id, file_id, parameter_id, parameter_name, origin FROM po
  WHERE origin IN ('Параметр из проекта', 'Параметр из неизвестного ФОП')),
filled AS (
  SELECT file_id, parameter_id, count(DISTINCT element_id) AS n FROM rv WHERE trim(value) <> '' GROUP BY ALL),
targets AS (SELECT name, count(DISTINCT guid) AS n, min(guid) AS guid FROM reg WHERE guid IS NOT NULL GROUP BY name)
SELECT o.project_id, pf.section, o.file_id, o.parameter_id, o.parameter_name, o.origin, coalesce(f.n, 0) AS filled_elements,
  coalesce(t.n, 0) AS candidates, CASE WHEN t.n = 1 THEN t.guid END AS target_guid,
  t.n = 1 AND EXISTS (SELECT 1 FROM pdef d WHERE d.file_id = o.file_id AND d.guid = t.guid) IS TRUE AS target_present
FROM odd o JOIN pf USING (file_id) LEFT JOIN filled f USING (file_id, parameter_id) LEFT JOIN targets t ON t.name = o.parameter_name
