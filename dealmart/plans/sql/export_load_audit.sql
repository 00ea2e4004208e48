SELECT file_name, status, count(*) FILTER (line_no > 1) AS data_lines,
    count(*) FILTER (line_no > 1 AND NOT considered) AS refused_lines,
    count(*) FILTER (considered AND line = '') AS empty_lines,
    count(*) FILTER (considered AND written IS NULL) AS malformed_lines,
    count(*) FILTER (considered AND line <> '' AND len(written) <> len(header)) AS wrong_width_lines,
    count(*) FILTER (considered AND line <> '' AND len(written) = len(header)) AS loaded_lines
FROM (SELECT *, line_no > 1 AND status = 'loaded' AS considered FROM checked_lines)
GROUP BY ALL
