-- Why each held title is or is not on the ratio report.
-- uses: resolved_holds, hold_ratios
SELECT record_id AS bib_record_id, all_holds,
       CASE WHEN titles.record_id IS NULL THEN 'no_title_row'
            WHEN cataloging_date_gmt IS NULL THEN 'uncatalogued'
            WHEN titles.bcode2 IS NULL OR titles.bcode2 IN ('s', 'n') THEN 'excluded_material'
            WHEN count_active_holds IS NULL THEN 'no_baseline_hold'
            WHEN count_active_holds = 0 THEN 'no_active_hold'
            WHEN count_active_copies = 0 THEN 'no_active_copy'
            WHEN is_over THEN 'reported'
            WHEN count_active_holds / count_active_copies > threshold THEN 'covered_by_orders'
            ELSE 'within_threshold' END AS verdict
FROM (
    SELECT record_id, count(*) AS all_holds
    FROM resolved_holds WHERE record_type_code = 'b' GROUP BY ALL
)
LEFT JOIN bib_record titles USING (record_id)
LEFT JOIN hold_ratios USING (record_id)
