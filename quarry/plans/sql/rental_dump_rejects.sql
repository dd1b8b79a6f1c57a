-- with: rental_tables
SELECT dump_file, line_no, block_name AS table_name, CAST(len(cols) AS INTEGER) AS expected,
       CAST(len(raw) AS INTEGER) AS found
FROM block_rows WHERE len(raw) <> len(cols)
