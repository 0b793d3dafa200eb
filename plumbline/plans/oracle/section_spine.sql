SELECT project_id, section, (SELECT run_ts FROM run) AS datetime FROM spine
