SELECT file_name, line_no, reason, line_text FROM csv_judged WHERE reason IS NOT NULL
