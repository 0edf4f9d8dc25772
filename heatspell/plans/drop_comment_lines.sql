-- Raw lines whose first character is not '#'.
SELECT file_path, line_no, value FROM raw_lines WHERE NOT starts_with(value, '#')
