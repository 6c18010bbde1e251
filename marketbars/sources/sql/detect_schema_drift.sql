SELECT file_id, source, status, len(data) AS data_lines,
       coalesce(array_to_string(missing, ','), '') AS missing_columns, present_columns
FROM {{inspected_files}}
