-- The length and first hold of each record's queue.
SELECT record_id, count(*) OVER (PARTITION BY record_id) AS queue_length,
       id AS head_id, patron_record_id AS head_patron_record_id, placed_gmt AS head_placed_gmt
FROM hold_request
WHERE record_id IS NOT NULL AND NOT (is_ir OR is_ill OR is_frozen)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY placed_gmt NULLS LAST, id) = 1
