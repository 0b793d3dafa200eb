SELECT DISTINCT p.project_id, p.section, sc.family_name
FROM (SELECT DISTINCT project_id, section FROM pf WHERE section IS NOT NULL) p
JOIN (SELECT DISTINCT family_name, replace(sheet, '_Семейства', '') AS section FROM (
        SELECT sheet, row_no, max(CASE WHEN col_name = 'Семейство' THEN value END) AS family_name
        FROM workbook_cells WHERE book = 'Обоснование объемов моделирования'
          AND sheet IN ('АР_Семейства', 'ВК_Семейства', 'КР_Семейства', 'ИТП_Семейства', 'ОВ_Семейства',
                        'СС_Семейства', 'ЭОМ_Семейства')
        GROUP BY sheet, row_no)
      WHERE family_name IS NOT NULL AND family_name NOT IN ('–', '-', '/xa0', chr(160))) sc USING (section)
WHERE NOT EXISTS (SELECT 1 FROM me JOIN pf f USING (file_id)
                  WHERE me.project_id = p.project_id AND f.section = p.section AND me.family_name = sc.family_name)
