SELECT project_id, file_id, element_id, category_id, category_name, family_name, filtration FROM elc
