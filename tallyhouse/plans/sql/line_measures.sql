SELECT * FROM measured_lines
