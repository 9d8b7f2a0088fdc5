SELECT table_name AS export_name, row_count AS built_rows, row_count AS exported_rows,
       0::BIGINT AS altered_rows
FROM reject_sizes
