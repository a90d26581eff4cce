-- The holds that break a rule, with the first such rule.
SELECT holds.id, holds.record_id, patron_record_id,
       CASE WHEN records.id IS NULL THEN 'unknown_record'
            WHEN deletion_date_gmt IS NOT NULL THEN 'deleted_record'
            WHEN coalesce(record_type_code NOT IN ('b', 'j', 'i'), true) THEN 'bad_record_type'
            WHEN patrons.record_id IS NULL THEN 'unknown_patron'
            WHEN is_ir IS NULL OR is_ill IS NULL OR is_frozen IS NULL THEN 'null_flag'
            WHEN coalesce(placed_gmt > TIMESTAMP '2019-09-01 12:00:00', true) THEN 'bad_placed_time'
       END AS reason
FROM hold_request holds
LEFT JOIN record_metadata records ON records.id = holds.record_id
LEFT JOIN patron_record patrons ON patrons.record_id = patron_record_id
WHERE reason IS NOT NULL
