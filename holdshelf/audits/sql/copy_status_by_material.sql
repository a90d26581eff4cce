-- The pairs of title and copy by material and state.
-- uses: active_copies
SELECT bcode2, count(*) AS copies,
       count(*) FILTER (state = 'no_record') AS no_record,
       count(*) FILTER (state = 'suppressed') AS suppressed,
       count(*) FILTER (state = 'active') AS active,
       count(*) FILTER (state = 'stale_transit') AS stale_transit,
       count(*) FILTER (state = 'other_status') AS other_status
FROM (
    SELECT DISTINCT bcode2, bib_record_id, item_record_id,
           CASE WHEN copies.record_id IS NULL OR id IS NULL THEN 'no_record'
                WHEN coalesce(is_suppressed, true) THEN 'suppressed'
                WHEN item_record_id IN (SELECT item_record_id FROM active_copies) THEN 'active'
                WHEN item_status_code = 't' THEN 'stale_transit'
                ELSE 'other_status' END AS state
    FROM bib_record_item_record_link
    JOIN bib_record titles ON titles.record_id = bib_record_id
    LEFT JOIN item_record copies ON copies.record_id = item_record_id
    LEFT JOIN record_metadata ON id = item_record_id
    WHERE item_record_id IS NOT NULL
)
GROUP BY bcode2
