SELECT source_name, line_no, column_name, raw_value FROM number_cells WHERE number IS NULL
