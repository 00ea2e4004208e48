SELECT file_name, line_no, table_name, [nullif(written[list_position(header, name)], '') FOR name IN names] AS cells
FROM checked_lines
WHERE status = 'loaded' AND line_no > 1 AND line <> '' AND len(written) = len(header)
