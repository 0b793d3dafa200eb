SELECT d.project_id, d.file_id, d.parameter_id, d.parameter_name, d.guid, k.kind,
  CAST((SELECT count(DISTINCT r.guid) FROM reg r WHERE r.name = d.parameter_name AND r.guid IS NOT NULL) AS BIGINT)
    AS registry_guids
FROM pdef d, (VALUES ('guid_renamed'), ('name_other_guid')) k(kind)
WHERE d.from_shared = 1 AND (
  (k.kind = 'guid_renamed' AND d.guid IN (SELECT guid FROM reg WHERE name IS NOT NULL)
     AND NOT EXISTS (SELECT 1 FROM reg r WHERE r.guid = d.guid AND r.name = d.parameter_name))
  OR (k.kind = 'name_other_guid'
     AND (d.guid IS NULL OR d.guid NOT IN (SELECT guid FROM reg WHERE name IS NOT NULL AND guid IS NOT NULL))
     AND d.parameter_name IN (SELECT name FROM reg WHERE name IS NOT NULL AND guid IS NOT NULL)))
