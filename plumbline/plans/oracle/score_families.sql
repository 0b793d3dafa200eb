SELECT project_id, section, correct_family FROM card
