-- Each volume's links to active copies.
-- uses: active_copies
SELECT volume_record_id, count(*) AS count_active_copies
FROM volume_record_item_record_link JOIN active_copies USING (item_record_id)
WHERE volume_record_id IS NOT NULL
GROUP BY ALL
