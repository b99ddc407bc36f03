SELECT * FROM export_lines
