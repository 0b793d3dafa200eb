SELECT project_id, section, family_unique_key, status_family, count(*) AS instances, count(DISTINCT file_id) AS files
FROM fam_rows
WHERE status_family NOT IN ('Исключить', 'Модель в контексте', 'Семейство загружаемое', 'Семейство системное')
  AND project_id NOT IN (SELECT project_id FROM rejected)
GROUP BY ALL
