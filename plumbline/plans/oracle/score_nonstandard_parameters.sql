SELECT s.project_id, s.section, CAST(coalesce(c.v, 0) AS BIGINT) AS nonstandard_files
FROM spine s LEFT JOIN m_nonstd c USING (project_id, section)
