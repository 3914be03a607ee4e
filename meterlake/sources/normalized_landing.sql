-- Every row and column of the monthly tables, with its file.
SELECT * EXCLUDE (table_name, file_month) FROM landing_rows
