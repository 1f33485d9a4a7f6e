SELECT record_id, system_code, source_file, line_no, start_text FROM lines WHERE hour IS NULL
