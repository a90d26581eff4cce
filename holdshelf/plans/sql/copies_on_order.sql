-- Each title's copies on the branch lines of orders without a receipt.
SELECT bib_record_id, sum(copies)::BIGINT AS count_copies_on_order
FROM bib_record_order_record_link
JOIN order_record_cmf USING (order_record_id)
ANTI JOIN order_record_received USING (order_record_id)
WHERE bib_record_id IS NOT NULL AND location_code <> 'multi'
GROUP BY ALL
