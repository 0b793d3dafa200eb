SELECT project_id, section, errors_navisworks FROM card
