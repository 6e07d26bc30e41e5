SELECT * EXCLUDE (line_id, memo) FROM invoice_lines
EXCEPT ALL
SELECT * EXCLUDE (line_id, memo) FROM invoice_lines_vpc
