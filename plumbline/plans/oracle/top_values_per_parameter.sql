SELECT project_id, parameter_name, CAST(rank AS INTEGER) AS rank, value, rows, rows / total AS share FROM (
  SELECT *, row_number() OVER (PARTITION BY project_id, parameter_name ORDER BY rows DESC, value) AS rank,
    sum(rows) OVER (PARTITION BY project_id, parameter_name) AS total
  FROM (SELECT project_id, parameter_name, value, count(*) AS rows FROM nv
        WHERE parameter_name IS NOT NULL AND value IS NOT NULL GROUP BY ALL))
WHERE rank <= 5
