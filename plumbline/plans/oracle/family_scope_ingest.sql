SELECT project_element, family_name, section FROM (
  SELECT sheet, row_no,
    max(CASE WHEN col_name = 'Проектный элемент' THEN value END) AS project_element,
    max(CASE WHEN col_name = 'Семейство' THEN value END) AS family_name,
    replace(sheet, '_Семейства', '') AS section
  FROM workbook_cells
  WHERE book = 'Обоснование объемов моделирования'
    AND sheet IN ('АР_Семейства', 'ВК_Семейства', 'КР_Семейства', 'ИТП_Семейства', 'ОВ_Семейства', 'СС_Семейства',
                  'ЭОМ_Семейства')
  GROUP BY sheet, row_no)
WHERE family_name IS NOT NULL AND family_name NOT IN ('–', '-', '/xa0', chr(160))
