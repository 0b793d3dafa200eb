SELECT project_id, file_id, parameter_id, value FROM rv
