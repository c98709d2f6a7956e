SELECT * FROM statement_lines
