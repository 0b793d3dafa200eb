SELECT family_id, family_name, versions FROM (
  SELECT family_id, family_name,
    row_number() OVER (PARTITION BY family_id ORDER BY version_num DESC NULLS LAST, family_name ASC NULLS LAST) AS rk,
    count(DISTINCT family_version_id) OVER (PARTITION BY family_id) AS versions
  FROM freg
  WHERE family_id IN (SELECT family_id FROM freg WHERE status = 'Разрешено')
    AND family_id NOT IN (SELECT family_id FROM me WHERE family_id IS NOT NULL))
WHERE rk = 1
