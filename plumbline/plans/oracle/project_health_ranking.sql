SELECT CAST(row_number() OVER (ORDER BY total_errors DESC, project_id) AS INTEGER) AS rank, project_id, total_errors,
  sections, worst_section
FROM (SELECT project_id,
        CAST(sum(errors_coordinates + errors_levels + errors_navisworks + errors_ws_links + errors_checking_parameters)
             AS BIGINT) AS total_errors,
        count(*) AS sections,
        arg_min(section, (-(errors_coordinates + errors_levels + errors_navisworks + errors_ws_links
                            + errors_checking_parameters), section)) AS worst_section
      FROM card GROUP BY project_id)
ORDER BY total_errors DESC, project_id LIMIT 10
