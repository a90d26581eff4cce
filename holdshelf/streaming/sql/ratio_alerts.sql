-- The titles and volumes over their threshold.
-- uses: hold_ratios
SELECT record_id, record_type_code, bib_record_id,
       count_active_holds, total_count_copies, ratio_holds_to_copies
FROM hold_ratios
WHERE is_over
