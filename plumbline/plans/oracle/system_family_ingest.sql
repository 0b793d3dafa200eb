SELECT DISTINCT
  max(CASE WHEN col_name = 'Типоразмер семейства' AND value <> '' THEN value END) AS type_name,
  max(CASE WHEN col_name = 'Семейство' AND value <> '' THEN value END) AS family_name,
  max(CASE WHEN col_name = 'Раздел' AND value <> '' THEN value END) AS section
FROM workbook_cells WHERE book = 'Системные семейства' AND sheet = 'Лист1' GROUP BY row_no
