WITH listed AS (
    SELECT *, json_extract(try_cast(field_value_options AS JSON), '$[*]') AS elements FROM raw_fields
), flattened AS (
    SELECT id, field_key, name, unnest(if(len(elements) > 0, elements, [NULL::JSON])) AS element FROM listed
)
SELECT id, field_key, name AS field_display_name,
    nullif(element ->> '$.id', '') AS option_id, nullif(element ->> '$.label', '') AS option_label
FROM flattened
