WITH arrivals AS (
    SELECT table_name, load_date, parsed_at, load_date - parsed_at::DATE AS lag_days,
        rank() OVER (PARTITION BY table_name, cells ORDER BY load_date) > 1 AS resent
    FROM raw_rows
    JOIN raw_columns USING (table_name)
    LEFT JOIN readable_times ON text = trim(cells[time_place], ' ')
    WHERE time_place IS NOT NULL
)
SELECT table_name, load_date, count(*) AS row_count, count(*) - count(parsed_at) AS untimed_rows,
    count(*) FILTER (lag_days > 1) AS late_rows, count(*) FILTER (resent) AS resent_rows,
    max(lag_days) AS max_lag_days, max(parsed_at) AS newest_time
FROM arrivals
GROUP BY ALL
