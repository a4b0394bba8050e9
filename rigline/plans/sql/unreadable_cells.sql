SELECT table_name, row_id, name AS column_name, machine, src_file, src_row, cell
FROM text_cells
WHERE as_time IS NULL AND as_number IS NULL AND as_integer IS NULL
