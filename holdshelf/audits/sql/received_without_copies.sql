-- The held titles with a received order and no active copy.
-- uses: bib_hold_counts
SELECT bib_record_id, count_active_holds, count(DISTINCT order_record_id) AS received_orders,
       max(received_date_gmt) AS last_received_gmt,
       (DATE '2019-09-01' - max(received_date_gmt)::DATE)::INT AS days_since_received,
       (SELECT count(DISTINCT item_record_id) FROM bib_record_item_record_link
        WHERE bib_record_id = counts.bib_record_id) AS linked_copies
FROM bib_hold_counts counts
JOIN bib_record_order_record_link USING (bib_record_id)
JOIN order_record_received USING (order_record_id)
WHERE count_active_holds > 0 AND count_active_copies = 0
GROUP BY bib_record_id, count_active_holds
