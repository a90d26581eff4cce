-- The catalogued titles on order that no baseline hold of any level is for.
-- uses: copies_on_order, active_copies_by_bib, baseline_holds_all_levels
SELECT bib_record_id, bcode2, count_copies_on_order,
       coalesce(count_active_copies, 0) AS count_active_copies
FROM copies_on_order
JOIN bib_record ON record_id = bib_record_id
LEFT JOIN active_copies_by_bib USING (bib_record_id)
ANTI JOIN baseline_holds_all_levels USING (bib_record_id)
WHERE count_copies_on_order > 0 AND cataloging_date_gmt IS NOT NULL
