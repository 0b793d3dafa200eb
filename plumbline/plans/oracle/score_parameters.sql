SELECT project_id, section, errors_checking_parameters FROM card
