-- The counts of each title with title-level holds.
-- uses: hold_ratios
SELECT bib_record_id, record_id, record_type_code, bcode2,
       count_active_holds, count_active_copies, count_copies_on_order
FROM hold_ratios
WHERE record_type_code = 'b'
