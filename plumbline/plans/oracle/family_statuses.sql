SELECT project_id, file_id, element_id, family_name, family_id, family_version_id, status_family, family_unique_key FROM fstat
