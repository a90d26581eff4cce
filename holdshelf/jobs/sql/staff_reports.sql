-- The main columns of the four staff reports, as one table.
-- uses: bib_ratio_report, volume_ratio_report, unfilled_holds, holds_without_active_copies
SELECT report, bib_num, vol_num, vol, id, record_id, count_active_holds, count_active_copies,
       count_copies_on_order, ratio_holds_to_copies, days_waiting
FROM (
    SELECT 'bib_ratio_report' AS report, * FROM bib_ratio_report
    UNION ALL BY NAME SELECT 'volume_ratio_report' AS report, * FROM volume_ratio_report
    UNION ALL BY NAME SELECT 'unfilled_holds' AS report, * FROM unfilled_holds
    UNION ALL BY NAME
    SELECT 'holds_without_active_copies' AS report, * FROM holds_without_active_copies
)
