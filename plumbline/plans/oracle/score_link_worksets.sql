SELECT s.project_id, s.section, CAST(coalesce(c.v, 0) AS BIGINT) AS errors_ws_links
FROM spine s LEFT JOIN m_links c USING (project_id, section)
