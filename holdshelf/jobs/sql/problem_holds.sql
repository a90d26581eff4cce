-- Each baseline hold that any of the three staff reports covers.
-- uses: baseline_holds, hold_ratios, unfilled_holds, remaining_holds, holds_without_active_copies
SELECT *
FROM (
    SELECT id, record_id, bib_record_id, patron_record_id,
           record_id IN (SELECT record_id FROM hold_ratios WHERE is_over) AS over_ratio,
           id IN (SELECT id FROM unfilled_holds JOIN remaining_holds USING (id)) AS unfilled,
           record_id IN (SELECT record_id FROM holds_without_active_copies) AS no_active_copy
    FROM baseline_holds
)
WHERE over_ratio OR unfilled OR no_active_copy
