WITH declared AS (
    SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM raw_columns
), cell_values AS (
    SELECT table_name, column_name, cells IS NOT NULL AS present, cells[place] AS value,
        count(cells[place]) OVER (PARTITION BY table_name, column_name, cells[place]) AS frequency
    FROM declared LEFT JOIN raw_rows USING (table_name)
)
SELECT table_name, column_name, count(*) FILTER (present) AS row_count,
    count(*) FILTER (present AND value IS NULL) AS null_count,
    count(*) FILTER (trim(value, ' ') = '') AS blank_count,
    count(*) FILTER (trim(value, ' ') <> '' AND (value LIKE ' %' OR value LIKE '% ')) AS padded_count,
    count(DISTINCT value) AS distinct_count, max(length(value)) AS max_length,
    first(value ORDER BY frequency DESC, value) AS top_value, max(frequency) AS top_count
FROM cell_values
GROUP BY ALL
