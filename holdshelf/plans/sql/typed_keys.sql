-- The text fields that should hold a display key, with the id it names if it is valid.
SELECT record_id, varfield_type_code, field_content,
       CASE WHEN regexp_full_match(field_content, '[a-z][0-9]+a?') AND number < 4294967296
            THEN ascii(field_content) * 4294967296 + number END AS named_id
FROM (
    SELECT *, try_cast(regexp_extract(field_content, '[0-9]+') AS BIGINT) AS number
    FROM varfield
    WHERE varfield_type_code IN ('k', 'w') AND field_content IS NOT NULL
)
