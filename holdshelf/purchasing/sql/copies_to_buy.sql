-- The copies that bring each held record within its threshold.
-- uses: hold_ratios
SELECT record_id, bib_record_id, record_type_code, count_active_holds, total_count_copies,
       threshold,
       ceil(count_active_holds / threshold)::BIGINT - total_count_copies AS copies_to_buy
FROM hold_ratios
WHERE count_active_holds > 0 AND copies_to_buy > 0
