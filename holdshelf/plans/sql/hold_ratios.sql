-- Demand, supply, ratio and threshold of each held title or volume of a reportable material.
-- uses: active_hold_counts, active_copies_by_bib, active_copies_by_volume, copies_on_order
SELECT *,
       count_active_copies + coalesce(count_copies_on_order, 0) AS total_count_copies,
       count_active_holds / nullif(total_count_copies, 0) AS ratio_holds_to_copies,
       CASE WHEN bcode2 = 'g' THEN 9 WHEN bcode2 IN ('i', 'j', 'q') THEN 6 ELSE 3 END AS threshold,
       coalesce(count_active_copies > 0 AND ratio_holds_to_copies > threshold, false) AS is_over
FROM (
    SELECT held.bib_record_id, held.record_id, record_type_code, bcode2, count_active_holds,
           coalesce(of_title.count_active_copies, of_volume.count_active_copies, 0)
               AS count_active_copies,
           count_copies_on_order
    FROM active_hold_counts held
    JOIN bib_record titles ON titles.record_id = held.bib_record_id
    LEFT JOIN active_copies_by_bib of_title
           ON of_title.bib_record_id = held.record_id AND record_type_code = 'b'
    LEFT JOIN active_copies_by_volume of_volume
           ON of_volume.volume_record_id = held.record_id AND record_type_code = 'j'
    LEFT JOIN copies_on_order ordered ON ordered.bib_record_id = held.bib_record_id
    WHERE bcode2 NOT IN ('s', 'n')
)
