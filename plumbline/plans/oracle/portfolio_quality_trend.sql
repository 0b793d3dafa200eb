, h AS (SELECT DISTINCT * FROM scorecard_history WHERE project_id IN (SELECT project_id FROM active)),
latest AS (
  SELECT r.datetime, h.* EXCLUDE (datetime), h.datetime AS scored_at,
    row_number() OVER (PARTITION BY r.datetime, h.project_id, h.section ORDER BY h.datetime DESC) AS rk
  FROM (SELECT DISTINCT datetime FROM h) r JOIN h ON h.datetime <= r.datetime)
SELECT datetime, section, count(*) AS projects, count(*) FILTER (WHERE scored_at < datetime) AS carried,
  CAST(sum(errors_coordinates) AS BIGINT) AS errors_coordinates, CAST(sum(errors_levels) AS BIGINT) AS errors_levels,
  CAST(sum(errors_navisworks) AS BIGINT) AS errors_navisworks, CAST(sum(errors_ws_links) AS BIGINT) AS errors_ws_links,
  CAST(sum(errors_checking_parameters) AS BIGINT) AS errors_checking_parameters, avg(correct_family) AS correct_family_avg
FROM latest WHERE rk = 1 GROUP BY ALL
