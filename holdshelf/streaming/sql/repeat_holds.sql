-- The holds that follow the same patron's hold on the same record within ten minutes.
SELECT id, patron_record_id, record_id, placed_gmt, lag(id) OVER request AS previous_id
FROM hold_request
WHERE patron_record_id IS NOT NULL AND record_id IS NOT NULL AND placed_gmt IS NOT NULL
WINDOW request AS (PARTITION BY patron_record_id, record_id ORDER BY placed_gmt, id)
QUALIFY placed_gmt <= lag(placed_gmt) OVER request + INTERVAL 600 SECONDS
