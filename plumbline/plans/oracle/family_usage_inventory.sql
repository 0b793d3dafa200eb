SELECT family_unique_key, status_family, min(family_name) AS family_name, min(family_id) AS family_id,
  min(family_version_id) AS family_version_id, count(*) AS instances, count(DISTINCT file_id) AS files,
  count(DISTINCT project_id) AS projects
FROM fstat GROUP BY family_unique_key, status_family
