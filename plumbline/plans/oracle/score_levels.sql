SELECT project_id, section, errors_levels FROM card
