SELECT project_id, norm, count(*) AS names, string_agg(family_name, ' | ' ORDER BY family_name) AS name_list,
  CAST(sum(n) AS BIGINT) AS instances
FROM (SELECT project_id, family_name, count(*) AS n,
        regexp_replace(trim(regexp_replace(regexp_replace(lower(family_name), '[_-]', ' ', 'g'), '\s+', ' ', 'g')),
                       ' *[0-9]+$', '') AS norm
      FROM me WHERE family_name IS NOT NULL GROUP BY project_id, family_name)
GROUP BY ALL HAVING count(*) >= 2
