SELECT file_name, line_no, feed, reason, line FROM {checked_lines} WHERE reason IS NOT NULL
