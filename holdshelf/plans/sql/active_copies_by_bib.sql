-- Each title's links to active copies.
-- uses: active_copies
SELECT bib_record_id, count(*) AS count_active_copies
FROM bib_record_item_record_link JOIN active_copies USING (item_record_id)
WHERE bib_record_id IS NOT NULL
GROUP BY ALL
