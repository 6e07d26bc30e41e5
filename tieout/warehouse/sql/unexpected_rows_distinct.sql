SELECT * FROM invoice_lines_vpc EXCEPT SELECT * FROM invoice_lines
