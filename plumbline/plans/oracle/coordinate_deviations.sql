SELECT c.project_id, c.file_id, c.element_id, c.section, c.n_s - m.n_s AS d_n_s, c.e_w - m.e_w AS d_e_w,
  c.elevation - m.elevation AS d_elevation, c.angle - m.angle AS d_angle,
  greatest(abs(c.n_s - m.n_s), abs(c.e_w - m.e_w), abs(c.elevation - m.elevation), abs(c.angle - m.angle)) AS max_abs,
  c.presence_of_errors
FROM coord c JOIN (SELECT project_id, max(n_s) AS n_s, max(e_w) AS e_w, max(elevation) AS elevation, max(angle) AS angle
                   FROM coord WHERE type_file = 'Разбивочный файл' GROUP BY project_id HAVING count(*) = 1) m
  USING (project_id)
WHERE c.type_file = 'Рабочий файл'
