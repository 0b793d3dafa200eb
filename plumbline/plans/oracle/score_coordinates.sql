SELECT s.project_id, s.section, CAST(coalesce(c.v, 0) AS BIGINT) AS errors_coordinates
FROM spine s LEFT JOIN m_coord c USING (project_id, section)
