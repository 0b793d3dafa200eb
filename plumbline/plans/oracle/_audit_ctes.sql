-- Shared definitions of the audit in DuckDB SQL, written from the audit rules.
-- Each query file continues this WITH list and ends with its own SELECT.
WITH
run AS (SELECT max(exported_at) AT TIME ZONE 'UTC' AS run_ts FROM model_files),
active AS (
  SELECT project_id, name FROM projects WHERE status IS NOT NULL AND status <> 'Не выгружать'),
sections AS (
  SELECT file_id, file_name,
    CASE WHEN file_name IS NULL THEN NULL
      WHEN contains(file_name, '_АР') OR contains(file_name, '-АР') THEN 'АР'
      WHEN contains(file_name, '_КР') OR contains(file_name, '-КР') THEN 'КР'
      WHEN contains(file_name, '_ВК') OR contains(file_name, '-ВК') THEN 'ВК'
      WHEN contains(file_name, '_ОВ') OR contains(file_name, '-ОВ') THEN 'ОВ'
      WHEN contains(file_name, '_ИТП') OR contains(file_name, '-ИТП') THEN 'ИТП'
      WHEN contains(file_name, '_СС') OR contains(file_name, '-СС') THEN 'СС'
      WHEN contains(file_name, '_КЖ') OR contains(file_name, '-КЖ') THEN 'КР'
      WHEN contains(file_name, '_ЭОМ') OR contains(file_name, '-ЭОМ') THEN 'ЭОМ'
      WHEN contains(file_name, '_РФ') OR contains(file_name, '-РФ') THEN 'РФ'
      WHEN contains(file_name, '_ТМ') OR contains(file_name, '-ТМ') THEN 'ИТП'
      WHEN contains(file_name, '_ПТ') OR contains(file_name, '-ПТ') THEN 'ВК'
      WHEN contains(file_name, '_АИ') OR contains(file_name, '-АИ') THEN 'АР'
      WHEN contains(file_name, '_ТХ') OR contains(file_name, '-ТХ') THEN 'ТХ'
      WHEN contains(file_name, '_ВНС') OR contains(file_name, '-ВНС') THEN 'ВК'
      WHEN contains(file_name, '_КФ') OR contains(file_name, '-КФ') THEN 'КФ'
      WHEN contains(file_name, '_АПТ') OR contains(file_name, '-АПТ') THEN 'СС'
      WHEN contains(file_name, '_ТЭ') OR contains(file_name, '-ТЭ') THEN 'АР'
      ELSE 'Прочее' END AS section
  FROM model_files),
pf AS (
  SELECT f.project_id, f.file_id, f.file_name, s.section
  FROM model_files f JOIN sections s USING (file_id)
  WHERE f.project_id IN (SELECT project_id FROM active)),
typed AS (
  SELECT pf.project_id, i.* FROM element_instances i JOIN pf USING (file_id) WHERE i.type_id <> -1),
me AS (
  SELECT t.project_id, t.file_id, t.element_id, t.category_id, et.type_name, et.family_name,
         lf.family_id, lf.family_version_id
  FROM typed t
  LEFT JOIN element_types et ON et.file_id = t.file_id AND et.type_id = t.type_id
  LEFT JOIN loaded_families lf ON lf.file_id = t.file_id AND lf.revit_family_id = t.revit_family_id),
elc AS (
  SELECT me.*, c.category_name,
    coalesce(c.upload = 1 AND c.reassigned_category = 'Модель' AND c.category_type = 'Model'
             AND c.parent_id IS NULL, false) AS filtration
  FROM me LEFT JOIN categories c USING (category_id)),
raw_values AS (
  SELECT pf.project_id, v.file_id, v.element_id, v.parameter_id, v.value_int, v.value_str, v.value_double,
         v.data_value_type, v.as_value_str
  FROM instance_values v JOIN pf USING (file_id)
  UNION ALL
  SELECT t.project_id, t.file_id, t.element_id, tv.parameter_id, tv.value_int, tv.value_str, tv.value_double,
         tv.data_value_type, tv.as_value_str
  FROM typed t JOIN type_values tv ON tv.file_id = t.file_id AND tv.element_id = t.type_id),
rv AS (
  SELECT project_id, file_id, element_id, parameter_id,
    CASE WHEN parameter_id = -1002053 THEN coalesce(value_str, as_value_str)
      WHEN data_value_type > 0 THEN
        regexp_replace(CAST(CAST(coalesce(value_double, value_int) AS DECIMAL(38, 7)) AS VARCHAR),
                       '(\.[0-9][0-9][0-9]*?)0+$', '\1')
      ELSE coalesce(value_str, as_value_str) END AS value
  FROM raw_values),
reg AS (
  SELECT line_no, f[2] AS guid, f[3] AS name
  FROM (SELECT line_no, string_split(regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), chr(9)) AS f
        FROM shared_parameter_lines)
  WHERE f[1] = 'PARAM'),
used AS (SELECT DISTINCT project_id, parameter_id FROM rv),
pdef AS (
  SELECT pf.project_id, d.file_id, d.parameter_id, d.parameter_name, d.from_shared, d.guid
  FROM parameter_defs d JOIN pf USING (file_id)),
po AS (
  SELECT d.project_id, d.file_id, d.parameter_id, d.parameter_name, coalesce(d.from_shared, 0) AS from_shared,
    d.guid,
    CASE WHEN u.parameter_id IS NULL THEN 'Неизвестно'
      WHEN coalesce(d.from_shared, 0) = 0 AND d.parameter_id > 5 AND d.guid = '0' AND r.guid IS NULL
        THEN 'Параметр из проекта'
      WHEN coalesce(d.from_shared, 0) = 0 AND d.parameter_id <= 5 AND d.guid = '0' AND r.guid IS NULL
        THEN 'Системный параметр'
      WHEN coalesce(d.from_shared, 0) = 1 AND d.parameter_id > 5 AND d.guid IS NOT NULL AND d.guid <> '0'
        AND r.guid IS NOT NULL THEN 'Параметр из ASML_ФОП'
      WHEN coalesce(d.from_shared, 0) = 1 AND d.parameter_id > 5
        AND (d.guid IS NULL OR (d.guid <> '0' AND r.guid IS NULL)) THEN 'Параметр из неизвестного ФОП'
      ELSE 'Неизвестно' END AS origin
  FROM pdef d
  LEFT JOIN (SELECT guid FROM reg WHERE name IS NOT NULL) r ON r.guid = d.guid
  LEFT JOIN used u ON u.project_id = d.project_id AND u.parameter_id = d.parameter_id),
up AS (
  SELECT project_id, parameter_id, min(file_id) AS file_id, min(parameter_name) AS parameter_name,
         min(from_shared) AS from_shared, min(guid) AS guid, min(origin) AS origin
  FROM po WHERE origin <> 'Неизвестно' GROUP BY project_id, parameter_id),
nv AS (
  SELECT rv.*, up.parameter_name FROM rv
  LEFT JOIN up ON up.project_id = rv.project_id AND up.parameter_id = rv.parameter_id),
num_ok AS (SELECT '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$' AS re),
bp_raw AS (
  SELECT a.project_id, a.file_id, a.element_id,
    n.value AS n_s_t, n.element_id IS NOT NULL AS n_s_p,
    e.value AS e_w_t, e.element_id IS NOT NULL AS e_w_p,
    h.value AS el_t, h.element_id IS NOT NULL AS el_p,
    g.value AS an_t, g.element_id IS NOT NULL AS an_p
  FROM nv a
  LEFT JOIN nv n ON n.file_id = a.file_id AND n.element_id = a.element_id AND n.parameter_name = 'С/Ю'
  LEFT JOIN nv e ON e.file_id = a.file_id AND e.element_id = a.element_id AND e.parameter_name = 'В/З'
  LEFT JOIN nv h ON h.file_id = a.file_id AND h.element_id = a.element_id AND h.parameter_name = 'Отм'
  LEFT JOIN nv g ON g.file_id = a.file_id AND g.element_id = a.element_id
                 AND g.parameter_name = 'Угол от истинного севера'
  WHERE a.value = 'Базовая точка проекта'),
bp AS (
  SELECT b.project_id, b.file_id, b.element_id, pf.section,
    CAST(printf('%.2f', CASE WHEN regexp_matches(n_s_t, (SELECT re FROM num_ok)) THEN TRY_CAST(trim(n_s_t) AS DOUBLE) END) AS DOUBLE) AS n_s,
    CAST(printf('%.2f', CASE WHEN regexp_matches(e_w_t, (SELECT re FROM num_ok)) THEN TRY_CAST(trim(e_w_t) AS DOUBLE) END) AS DOUBLE) AS e_w,
    CAST(printf('%.2f', CASE WHEN regexp_matches(el_t, (SELECT re FROM num_ok)) THEN TRY_CAST(trim(el_t) AS DOUBLE) END) AS DOUBLE) AS elevation,
    CAST(printf('%.2f', CASE WHEN regexp_matches(an_t, (SELECT re FROM num_ok)) THEN TRY_CAST(trim(an_t) AS DOUBLE) END) AS DOUBLE) AS angle,
    CASE WHEN pf.section = 'РФ' THEN 'Разбивочный файл' ELSE 'Рабочий файл' END AS type_file,
    (n_s_p AND (n_s_t IS NULL OR NOT regexp_matches(n_s_t, (SELECT re FROM num_ok))))
    OR (e_w_p AND (e_w_t IS NULL OR NOT regexp_matches(e_w_t, (SELECT re FROM num_ok))))
    OR (el_p AND (el_t IS NULL OR NOT regexp_matches(el_t, (SELECT re FROM num_ok))))
    OR (an_p AND (an_t IS NULL OR NOT regexp_matches(an_t, (SELECT re FROM num_ok)))) AS bad
  FROM bp_raw b JOIN pf USING (file_id)),
lv_raw AS (
  SELECT a.project_id, a.file_id, a.element_id, n.value AS name, f.value AS facade
  FROM nv a
  LEFT JOIN nv n ON n.file_id = a.file_id AND n.element_id = a.element_id AND n.parameter_name = 'Имя'
  LEFT JOIN nv f ON f.file_id = a.file_id AND f.element_id = a.element_id AND f.parameter_name = 'Фасад'
  WHERE a.value = 'Уровень'),
lv AS (
  SELECT l.project_id, l.file_id, pf.file_name, pf.section, l.element_id, l.name,
    CAST(round_even(CASE WHEN regexp_matches(replace(facade, ',', '.'), (SELECT re FROM num_ok))
                    THEN TRY_CAST(trim(replace(facade, ',', '.')) AS DOUBLE) END * 304.8, 0) AS BIGINT) AS benchmark,
    facade IS NOT NULL AND NOT regexp_matches(replace(facade, ',', '.'), (SELECT re FROM num_ok)) AS bad_elevation
  FROM lv_raw l JOIN pf USING (file_id)),
master_names AS (SELECT DISTINCT project_id, name FROM lv WHERE section = 'РФ' AND name IS NOT NULL),
lvf AS (
  SELECT lv.*, m.name IS NOT NULL AS in_master,
    m.name IS NOT NULL AND (starts_with(lv.name, 'АР_+') OR starts_with(lv.name, 'АР_-')
      OR starts_with(lv.name, 'КР_+') OR starts_with(lv.name, 'КР_-')) AS checked,
    replace(coalesce(split_part(lv.name, '_', 2), ''), ',', '.') AS token
  FROM lv LEFT JOIN master_names m ON m.project_id = lv.project_id AND m.name = lv.name),
lvn AS (
  SELECT *, round_even(CASE WHEN regexp_matches(token, (SELECT re FROM num_ok))
                       THEN TRY_CAST(trim(token) AS DOUBLE) END * 1000, 0) AS n,
    checked AND NOT regexp_matches(token, (SELECT re FROM num_ok)) AS bad_token
  FROM lvf),
rejected AS (
  SELECT DISTINCT project_id, reason FROM (
    SELECT a.project_id, 'duplicate_name' AS reason FROM active a
      WHERE (SELECT count(*) FROM projects p WHERE p.name = a.name) > 1
    UNION ALL SELECT project_id, 'null_file_name' FROM pf WHERE file_name IS NULL
    UNION ALL SELECT project_id, 'null_family_name' FROM me WHERE family_name IS NULL
    UNION ALL SELECT project_id, 'bad_coordinate' FROM bp WHERE bad
    UNION ALL SELECT project_id, 'bad_elevation' FROM lv WHERE bad_elevation
    UNION ALL SELECT project_id, 'bad_level_token' FROM lvn WHERE bad_token)),
scored_pf AS (SELECT * FROM pf WHERE project_id NOT IN (SELECT project_id FROM rejected)),
spine AS (
  SELECT DISTINCT project_id, section FROM scored_pf WHERE section IS NOT NULL),
coord AS (
  SELECT bp.*,
    CASE WHEN m.cnt = 1 AND (coalesce(bp.n_s <> m.n_s, true) OR coalesce(bp.e_w <> m.e_w, true)
         OR coalesce(bp.elevation <> m.elevation, true) OR coalesce(bp.angle <> m.angle, true))
      THEN 'Присутствуют' ELSE 'Отсутствуют' END AS presence_of_errors
  FROM bp LEFT JOIN (
    SELECT project_id, count(*) AS cnt, max(n_s) AS n_s, max(e_w) AS e_w, max(elevation) AS elevation,
           max(angle) AS angle
    FROM bp WHERE type_file = 'Разбивочный файл' GROUP BY project_id) m USING (project_id)
  WHERE bp.project_id NOT IN (SELECT project_id FROM rejected)),
not_in_master AS (SELECT * FROM lv WHERE NOT EXISTS (
  SELECT 1 FROM master_names m WHERE m.project_id = lv.project_id AND m.name = lv.name)),
dup_elev AS (
  SELECT project_id, file_id, section, benchmark, count(*) AS level_count,
    'Модель: ' || coalesce(min(file_name), '') || ' дублируется отметка: ' || CAST(benchmark AS VARCHAR) AS message
  FROM lv WHERE section IS DISTINCT FROM 'РФ' AND benchmark IS NOT NULL
  GROUP BY project_id, file_id, section, benchmark HAVING count(*) >= 2),
mismatch AS (
  SELECT project_id, file_id, section, element_id, name, benchmark,
    CASE WHEN n / 1000 = benchmark THEN 'Нет ''.'' в имени уровня'
      WHEN benchmark > n THEN 'Отметка уровная выше чем в имени'
      WHEN benchmark < n THEN 'Отметка уровная ниже чем в имени' END AS verdict
  FROM lvn
  WHERE checked AND benchmark IS NOT NULL AND benchmark <> 0 AND n IS NOT NULL
    AND project_id NOT IN (SELECT project_id FROM rejected)),
views AS (
  SELECT v.file_id, v.element_id, v.value AS navis, c.value AS borders_3d_view
  FROM nv v LEFT JOIN nv c ON c.file_id = v.file_id AND c.element_id = v.element_id
                          AND c.parameter_name = 'Границы 3D вида'
  WHERE v.parameter_name = 'Имя вида' AND contains(lower(v.value), 'navis')),
view_rows AS (
  SELECT s.project_id, s.file_id, s.section, v.element_id, v.navis, v.borders_3d_view,
    count(*) OVER (PARTITION BY s.file_id) AS n
  FROM scored_pf s LEFT JOIN views v USING (file_id)),
view_find AS (
  SELECT project_id, file_id, section, element_id, navis, borders_3d_view,
    CASE WHEN n > 1 THEN 'Есть дубликат' WHEN element_id IS NULL THEN 'Вид отсутствует'
      WHEN borders_3d_view = '1.00' THEN 'Включена подрезка' ELSE '' END AS type_error
  FROM view_rows),
link_find AS (
  SELECT DISTINCT e.project_id, e.file_id, pf.section, e.element_id, e.type_name, w.value,
    CASE WHEN w.value IS NULL OR contains(w.value, '#') OR contains(w.value, '!') OR contains(w.value, '02_')
      OR contains(w.value, '_АР') OR contains(w.value, '_ВК') OR contains(w.value, '_КФ')
      OR contains(w.value, '_ОВ') OR contains(w.value, '_ЭОМ') OR contains(w.value, '_СС')
      OR contains(w.value, '_РФ') OR contains(w.value, '_КР') OR contains(w.value, 'Связ')
      OR contains(w.value, 'связ') THEN 'Не учитывается' ELSE 'Учитывается' END AS status
  FROM elc e JOIN pf USING (file_id)
  LEFT JOIN nv w ON w.file_id = e.file_id AND w.element_id = e.element_id AND w.parameter_name = 'Рабочий набор'
  WHERE e.category_name = 'Связанные файлы'),
dup_params AS (
  SELECT project_id, file_id, parameter_name, count(*) AS parameter_count,
    string_agg(origin, ', ' ORDER BY parameter_id, origin) AS type_parameters,
    bool_or(contains(origin, 'Параметр из')) AS fact_verification
  FROM po WHERE origin <> 'Неизвестно' AND parameter_name IS NOT NULL
  GROUP BY project_id, file_id, parameter_name HAVING count(*) > 1),
freg AS (SELECT DISTINCT * FROM family_registry),
sysfam AS (
  SELECT DISTINCT max(CASE WHEN col_name = 'Семейство' AND value <> '' THEN value END) AS family_name
  FROM workbook_cells WHERE book = 'Системные семейства' AND sheet = 'Лист1' GROUP BY row_no),
fnames AS (SELECT DISTINCT project_id, family_name FROM me WHERE family_name IS NOT NULL),
fcopies AS (
  SELECT a.project_id, a.family_name,
    length(a.family_name) > 0 AND EXISTS (SELECT 1 FROM fnames b WHERE b.project_id = a.project_id
      AND b.family_name = substr(a.family_name, 1, length(a.family_name) - 1)) AS is_copy
  FROM fnames a),
p5 AS (SELECT file_id, element_id, value FROM rv WHERE parameter_id = 5),
fstat AS (
  SELECT e.project_id, e.file_id, e.element_id, e.family_name, e.family_id, e.family_version_id,
    CASE WHEN x.status = 'Разрешено' THEN 'Семейство загружаемое'
      WHEN x.status = 'Устарело' THEN 'Обновить версию семейства'
      WHEN x.status = 'Архив' THEN 'Семейство в архиве'
      WHEN x.status = 'Запрещено' THEN 'Семейство запрещено'
      WHEN EXISTS (SELECT 1 FROM freg r WHERE r.family_name = e.family_name
                   AND (r.status IS NULL OR r.status <> 'Редактируется')) THEN 'Семейство незарегистрированное'
      WHEN e.family_name IN (SELECT family_name FROM sysfam WHERE family_name IS NOT NULL) THEN 'Семейство системное'
      WHEN p.value = '1.00' THEN 'Модель в контексте'
      WHEN c.is_copy THEN 'Семейство задублировано'
      WHEN EXISTS (SELECT 1 FROM freg r WHERE r.family_id = e.family_id AND r.family_version_id = e.family_version_id
                   AND r.family_name IS NOT NULL) THEN 'Семейство переименованное'
      WHEN EXISTS (SELECT 1 FROM freg r WHERE r.family_name = e.family_name AND r.status = 'Редактируется')
        THEN 'Исключить'
      ELSE 'Семейство неизвестное' END AS status_family,
    coalesce(e.family_name, '') || '_' || coalesce(CAST(e.family_id AS VARCHAR), '') || '_'
      || coalesce(CAST(e.family_version_id AS VARCHAR), '') AS family_unique_key,
    e.filtration, pf.section
  FROM elc e JOIN pf USING (file_id)
  LEFT JOIN freg x ON x.family_name IS NOT DISTINCT FROM e.family_name AND x.family_id = e.family_id
                  AND x.family_version_id = e.family_version_id
  LEFT JOIN p5 p ON p.file_id = e.file_id AND p.element_id = e.element_id
  LEFT JOIN fcopies c ON c.project_id = e.project_id AND c.family_name = e.family_name),
m_coord AS (SELECT project_id, section, count(*) AS v FROM coord WHERE presence_of_errors = 'Присутствуют'
            GROUP BY ALL),
m_links AS (SELECT project_id, section, count(DISTINCT file_id) AS v FROM link_find WHERE status = 'Учитывается'
            GROUP BY ALL),
m_nonstd AS (
  SELECT s.project_id, s.section, count(DISTINCT u.file_id) AS v
  FROM up u JOIN scored_pf s ON s.project_id = u.project_id AND s.file_id = u.file_id
  WHERE u.origin IN ('Параметр из проекта', 'Параметр из неизвестного ФОП') GROUP BY ALL),
m_dup AS (
  SELECT s.project_id, s.section, count(DISTINCT d.file_id) AS v
  FROM dup_params d JOIN scored_pf s USING (project_id, file_id) WHERE d.fact_verification GROUP BY ALL),
m_views AS (SELECT project_id, section, count(DISTINCT file_id) AS v FROM view_find
            WHERE type_error IN ('Вид отсутствует', 'Включена подрезка', 'Есть дубликат') GROUP BY ALL),
m_missing AS (SELECT project_id, section, count(*) AS v FROM not_in_master GROUP BY ALL),
m_mismatch AS (SELECT project_id, section, count(*) AS v FROM mismatch WHERE verdict IS NOT NULL GROUP BY ALL),
m_dupel AS (SELECT project_id, section, count(DISTINCT message) AS v FROM dup_elev GROUP BY ALL),
fam_rows AS (
  SELECT * FROM fstat WHERE filtration AND coalesce(section NOT IN ('РФ', 'КФ'), true)
    AND coalesce(family_name NOT IN ('Связанная модель Revit', 'Растровое изображение'), true)),
m_fam AS (
  SELECT project_id, section,
    count(DISTINCT CASE WHEN status_family IN ('Семейство загружаемое', 'Семейство системное')
                        THEN family_unique_key END) AS num,
    count(DISTINCT CASE WHEN status_family NOT IN ('Исключить', 'Модель в контексте')
                        THEN family_unique_key END) AS den
  FROM fam_rows GROUP BY ALL),
card AS (
  SELECT (SELECT run_ts FROM run) AS datetime, s.project_id, s.section,
    CAST(coalesce(c.v, 0) AS BIGINT) AS errors_coordinates,
    CAST(coalesce(mm.v, 0) + coalesce(mw.v, 0) + coalesce(md.v, 0) AS BIGINT) AS errors_levels,
    CAST(coalesce(vw.v, 0) AS BIGINT) AS errors_navisworks,
    CAST(coalesce(l.v, 0) AS BIGINT) AS errors_ws_links,
    CAST(coalesce(ns.v, 0) + coalesce(dp.v, 0) AS BIGINT) AS errors_checking_parameters,
    coalesce(CAST(printf('%.2f', CASE WHEN f.den > 0 THEN f.num / f.den END) AS DOUBLE), 0.0) AS correct_family
  FROM spine s
  LEFT JOIN m_coord c USING (project_id, section) LEFT JOIN m_missing mm USING (project_id, section)
  LEFT JOIN m_mismatch mw USING (project_id, section) LEFT JOIN m_dupel md USING (project_id, section)
  LEFT JOIN m_views vw USING (project_id, section) LEFT JOIN m_links l USING (project_id, section)
  LEFT JOIN m_nonstd ns USING (project_id, section) LEFT JOIN m_dup dp USING (project_id, section)
  LEFT JOIN m_fam f USING (project_id, section))
