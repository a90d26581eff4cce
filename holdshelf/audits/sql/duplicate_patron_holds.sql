-- Every hold of a patron on a record after the first.
SELECT id, patron_record_id, record_id, first(id) OVER queue AS kept_id,
       (epoch_us(placed_gmt) - epoch_us(first(placed_gmt) OVER queue)) // 1000000
           AS seconds_after_kept
FROM hold_request
WHERE patron_record_id IS NOT NULL AND record_id IS NOT NULL
WINDOW queue AS (PARTITION BY patron_record_id, record_id ORDER BY placed_gmt NULLS LAST, id)
QUALIFY id <> kept_id
