SELECT file_id, line_no, reason, line_text FROM ${typed_lines} WHERE reason IS NOT NULL
