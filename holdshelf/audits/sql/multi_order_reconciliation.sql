-- The orders whose total line and branch lines disagree.
SELECT order_record_id,
       coalesce(sum(copies) FILTER (location_code = 'multi'), 0)::BIGINT AS multi_copies,
       coalesce(sum(copies) FILTER (location_code <> 'multi'), 0)::BIGINT AS branch_copies,
       count(*) FILTER (location_code <> 'multi') AS branch_lines,
       EXISTS (FROM order_record_received WHERE order_record_id = lines.order_record_id)
           AS is_received
FROM order_record_cmf lines
WHERE order_record_id IS NOT NULL
GROUP BY order_record_id
HAVING bool_or(location_code = 'multi') AND multi_copies <> branch_copies
