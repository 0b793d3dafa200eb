SELECT project_id, file_id, norm, count(*) AS names, string_agg(parameter_name, ' | ' ORDER BY parameter_name) AS name_list
FROM (SELECT DISTINCT project_id, file_id, parameter_name,
        regexp_replace(trim(regexp_replace(lower(parameter_name), '\s+', ' ', 'g')), '[ _]*[0-9]+$', '') AS norm
      FROM pdef WHERE parameter_name IS NOT NULL)
GROUP BY ALL HAVING count(*) >= 2
