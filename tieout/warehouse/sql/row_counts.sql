SELECT *, n_expected = n_actual AS counts_equal
FROM (SELECT (SELECT count(*) FROM invoice_lines) AS n_expected, (SELECT count(*) FROM invoice_lines_vpc) AS n_actual)
