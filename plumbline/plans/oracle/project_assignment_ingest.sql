SELECT DISTINCT
  max(CASE WHEN col_name = 'Название объекта' THEN value END) AS object_name,
  max(CASE WHEN col_name = 'Краткое наименование' THEN value END) AS short_name,
  max(CASE WHEN col_name = 'Этап' THEN value END) AS stage,
  max(CASE WHEN col_name = 'Дом' THEN value END) AS building,
  max(CASE WHEN col_name = 'Стадия' THEN value END) AS phase,
  max(CASE WHEN col_name = 'Статус' THEN value END) AS status,
  max(CASE WHEN col_name = 'Версия бренд-листа' THEN value END) AS brand_version,
  max(CASE WHEN col_name = 'Класс жилья' THEN value END) AS housing_class,
  max(CASE WHEN col_name = 'Регион' THEN value END) AS region,
  max(CASE WHEN col_name = 'Версия EIR' THEN value END) AS eir_version,
  max(CASE WHEN col_name = 'Версия Revit' THEN value END) AS tool_version,
  max(CASE WHEN col_name = 'Ответственный' THEN value END) AS coordinator,
  max(CASE WHEN col_name = 'АР' THEN value END) AS ar,
  max(CASE WHEN col_name = 'КР' THEN value END) AS kr,
  max(CASE WHEN col_name = 'ОВ' THEN value END) AS ov,
  max(CASE WHEN col_name = 'ВК' THEN value END) AS vk,
  max(CASE WHEN col_name = 'ЭОМ' THEN value END) AS eom,
  max(CASE WHEN col_name = 'СС' THEN value END) AS ss,
  max(CASE WHEN col_name = 'Код проекта ПМ' THEN value END) AS pm_code
FROM workbook_cells WHERE book = 'Распределение по проектам' AND sheet = 'Сводная таблица' GROUP BY row_no
