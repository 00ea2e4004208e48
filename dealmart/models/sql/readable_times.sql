-- Each distinct trimmed time text that can be read, with its format and UTC time.
WITH shaped AS (
    SELECT text,
        CASE
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:[0-5]\d)?)?')
                THEN 'iso'
            WHEN regexp_full_match(text, '\d{9,10}') THEN 'epoch'
            WHEN regexp_full_match(text, '\d{8}|\d{14}') THEN 'compact'
            WHEN regexp_full_match(text, '\d\d?(/\d\d?/| [A-Za-z]{3} )\d{4}( \d\d:\d\d:\d\d)?') THEN 'day_first'
        END AS format,
        regexp_extract(text, '([+-])(\d\d):(\d\d)$', ['sign', 'hours', 'minutes']) AS zone
    FROM (SELECT DISTINCT trim(raw_text, ' ') AS text FROM time_cells)
), local_times AS (
    SELECT text, format,
        CASE format
            WHEN 'iso' THEN try_strptime(replace(text[1:19], 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
            WHEN 'epoch' THEN make_timestamp(try_cast(text AS BIGINT) * 1000000)
            WHEN 'compact' THEN try_strptime(rpad(text, 14, '0'), '%Y%m%d%H%M%S')
            WHEN 'day_first' THEN try_strptime(text, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y', '%d %b %Y %H:%M:%S', '%d %b %Y'])
        END AS local_time,
        coalesce(try_cast(zone.hours AS INTEGER) * 60 + try_cast(zone.minutes AS INTEGER), 0)
            * if(zone.sign = '-', -1, 1) AS offset_minutes
    FROM shaped
)
SELECT text, format, local_time - to_minutes(offset_minutes) AS parsed_at
FROM local_times
WHERE year(local_time) > 0 AND abs(offset_minutes) <= 18 * 60
