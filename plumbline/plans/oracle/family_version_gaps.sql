SELECT g.project_id, g.file_id, g.family_id, g.family_version_id, min(g.family_name) AS family_name,
  (SELECT min(version_num) FROM freg r WHERE r.family_id = g.family_id AND r.family_version_id = g.family_version_id)
    AS used_version_num,
  (SELECT max(version_num) FROM freg r WHERE r.family_id = g.family_id AND r.status = 'Разрешено')
    AS latest_version_num,
  count(*) AS instances
FROM fstat g WHERE status_family = 'Обновить версию семейства'
GROUP BY g.project_id, g.file_id, g.family_id, g.family_version_id
