-- The holds of both baselines by record type.
-- uses: baseline_holds, baseline_holds_all_levels
SELECT baseline, record_type_code, count(record_type_code) AS "count", count(*) AS count_holds
FROM (
    SELECT 'main' AS baseline, record_type_code FROM baseline_holds
    UNION ALL
    SELECT 'all_levels', record_type_code FROM baseline_holds_all_levels
)
GROUP BY ALL
