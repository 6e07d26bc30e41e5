SELECT * FROM invoice_lines_vpc EXCEPT ALL SELECT * FROM invoice_lines
