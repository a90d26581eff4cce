-- The counted titles with copies on open orders that are more than 90 days old.
-- uses: hold_ratios
SELECT overdue.*, count_active_holds, count_active_copies,
       (NOT is_over AND count_active_copies > 0
        AND count_active_holds / nullif(total_count_copies - overdue_copies, 0) > threshold
       ) IS TRUE AS hides_shortage
FROM (
    SELECT bib_record_id, count(DISTINCT order_record_id) AS overdue_orders,
           sum(copies)::BIGINT AS overdue_copies, min(creation_date_gmt) AS oldest_order_gmt
    FROM bib_record_order_record_link
    JOIN order_record_cmf USING (order_record_id)
    JOIN record_metadata ON id = order_record_id
    ANTI JOIN order_record_received USING (order_record_id)
    WHERE location_code <> 'multi' AND creation_date_gmt < TIMESTAMP '2019-06-03 12:00:00'
    GROUP BY ALL
) overdue
JOIN hold_ratios USING (bib_record_id)
WHERE record_type_code = 'b' AND overdue_copies > 0
