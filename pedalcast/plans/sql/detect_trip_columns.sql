SELECT source_file, start_column, start_position, member_column, member_position FROM detected
