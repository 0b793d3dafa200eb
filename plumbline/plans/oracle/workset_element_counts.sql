SELECT project_id, file_id, value AS workset, count(DISTINCT element_id) AS elements, count(*) AS rows
FROM rv WHERE parameter_id = -1002053 GROUP BY ALL
