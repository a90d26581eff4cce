-- The title report under three ideas of which holds count.
-- uses: resolved_holds, active_patrons, active_copies_by_bib, copies_on_order
WITH local_holds AS (
    SELECT *, unnest(['standard', 'with_frozen', 'ready_only']) AS demand_rule,
           (delay_days > 0 AND placed_gmt + to_days(delay_days) > TIMESTAMP '2019-09-01 12:00:00')
               IS TRUE AS is_delayed
    FROM resolved_holds SEMI JOIN active_patrons USING (patron_record_id)
    WHERE record_type_code = 'b' AND NOT (is_ir OR is_ill)
), reported AS (
    SELECT demand_rule, bib_record_id, count(*) AS count_active_holds,
           count_active_copies + coalesce(count_copies_on_order, 0) AS total_count_copies,
           count(*) / nullif(total_count_copies, 0) AS ratio_holds_to_copies
    FROM local_holds
    JOIN bib_record USING (record_id)
    JOIN active_copies_by_bib USING (bib_record_id)
    LEFT JOIN copies_on_order USING (bib_record_id)
    WHERE cataloging_date_gmt IS NOT NULL AND bcode2 NOT IN ('s', 'n')
      AND (NOT is_frozen OR demand_rule = 'with_frozen')
      AND NOT (is_delayed AND demand_rule = 'ready_only')
    GROUP BY demand_rule, bib_record_id, bcode2, count_active_copies, count_copies_on_order
    HAVING ratio_holds_to_copies
           > CASE WHEN bcode2 = 'g' THEN 9 WHEN bcode2 IN ('i', 'j', 'q') THEN 6 ELSE 3 END
)
SELECT *, bool_or(demand_rule = 'standard') OVER (PARTITION BY bib_record_id) AS in_standard_report
FROM reported
