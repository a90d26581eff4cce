-- The records with active holds and no active copy.
-- uses: hold_ratios, record_keys
SELECT display_key AS bib_num, record_id, record_type_code, bcode2, count_active_holds,
       coalesce(count_copies_on_order, 0) AS count_copies_on_order
FROM hold_ratios LEFT JOIN record_keys ON id = bib_record_id
WHERE count_active_holds > 0 AND count_active_copies = 0
