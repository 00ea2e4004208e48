SELECT table_name, names[sort_place] AS sort_column, count(cells) AS row_count,
    count(cells) - count(cells[sort_place]) AS null_keys, min(cells[sort_place]) AS min_key,
    max(cells[sort_place]) AS max_key, 0::BIGINT AS out_of_order_rows
FROM raw_columns LEFT JOIN raw_rows USING (table_name)
GROUP BY ALL
