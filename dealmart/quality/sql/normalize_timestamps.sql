SELECT source, raw_text, coalesce(t.format, 'unreadable') AS format, parsed_at, count(*) AS occurrences
FROM time_cells LEFT JOIN readable_times t ON t.text = trim(raw_text, ' ')
WHERE raw_text IS NOT NULL
GROUP BY ALL
