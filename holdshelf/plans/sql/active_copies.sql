-- The copies that count as supply at noon on 1 September 2019.
SELECT copies.record_id AS item_record_id, item_status_code, location_code
FROM item_record copies
JOIN record_metadata records ON records.id = copies.record_id
WHERE NOT is_suppressed
  AND CASE item_status_code
          WHEN 't' THEN record_last_updated_gmt > TIMESTAMP '2019-07-02'
          ELSE item_status_code IN ('-', '!', 'b', 'p', '(', '@', ')', '_', '=', '+')
      END
