-- The key, without and with its suffix, of every id that a report can show.
SELECT id, chr((id // 4294967296)::INT) || (id % 4294967296) AS record_key,
       record_key || 'a' AS display_key
FROM (
    SELECT id FROM record_metadata
    UNION
    SELECT bib_record_id FROM bib_record_volume_record_link
)
WHERE id // 4294967296 BETWEEN ascii('a') AND ascii('z')
