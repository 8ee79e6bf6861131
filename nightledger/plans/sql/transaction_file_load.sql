SELECT * EXCLUDE (line_id) FROM (${valid_lines})
