-- Every delivered line with its cells (null if malformed), its file's header and its file's status.
WITH split AS (
    SELECT *, 'raw_' || split_part(file_name, '/', 1) AS table_name,
        CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+') THEN [
            if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1)
        ] END AS written
    FROM export_lines
)
SELECT l.*, h.written AS header, t.names,
    CASE WHEN t.names IS NULL THEN 'unknown_table'
        WHEN list_sort([name FOR name IN h.written IF list_contains(t.names, name)]) = list_sort(t.names) THEN 'loaded'
        ELSE 'bad_header' END AS status
FROM split l
LEFT JOIN split h ON h.file_name = l.file_name AND h.line_no = 1
LEFT JOIN raw_columns t ON t.table_name = l.table_name
