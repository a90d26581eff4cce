-- The title report at noon on the first of June to September 2019.
-- uses: active_holds
WITH clocks (clock, in_transit_since) AS (
    VALUES (TIMESTAMP '2019-06-01 12:00:00', TIMESTAMP '2019-04-01'),
           (TIMESTAMP '2019-07-01 12:00:00', TIMESTAMP '2019-05-02'),
           (TIMESTAMP '2019-08-01 12:00:00', TIMESTAMP '2019-06-01'),
           (TIMESTAMP '2019-09-01 12:00:00', TIMESTAMP '2019-07-02')
), demand AS (
    SELECT clock, bib_record_id, count(*) AS count_active_holds
    FROM active_holds JOIN clocks ON coalesce(placed_gmt <= clock, true)
    WHERE record_type_code = 'b'
    GROUP BY ALL
), supply AS (
    SELECT clock, bib_record_id, count(*) AS count_active_copies
    FROM bib_record_item_record_link
    JOIN item_record ON record_id = item_record_id
    JOIN record_metadata ON id = item_record_id
    JOIN clocks ON coalesce(creation_date_gmt <= clock, true)
    WHERE NOT is_suppressed
      AND CASE item_status_code
              WHEN 't' THEN record_last_updated_gmt > in_transit_since
              ELSE item_status_code IN ('-', '!', 'b', 'p', '(', '@', ')', '_', '=', '+')
          END
    GROUP BY ALL
), ordered AS (
    SELECT clock, bib_record_id, sum(copies)::BIGINT AS copies
    FROM bib_record_order_record_link
    JOIN order_record_cmf USING (order_record_id)
    LEFT JOIN (
        SELECT order_record_id, min(coalesce(received_date_gmt, '-infinity')) AS closed
        FROM order_record_received GROUP BY ALL
    ) USING (order_record_id)
    JOIN clocks ON coalesce(closed > clock, true)
    WHERE location_code <> 'multi'
    GROUP BY ALL
)
SELECT clock::DATE AS report_date, bib_record_id, count_active_holds, count_active_copies,
       coalesce(copies, 0) AS count_copies_on_order,
       count_active_holds / nullif(count_active_copies + count_copies_on_order, 0)
           AS ratio_holds_to_copies
FROM demand
JOIN supply USING (clock, bib_record_id)
LEFT JOIN ordered USING (clock, bib_record_id)
JOIN bib_record ON record_id = bib_record_id
WHERE bcode2 NOT IN ('s', 'n')
  AND ratio_holds_to_copies
      > CASE WHEN bcode2 = 'g' THEN 9 WHEN bcode2 IN ('i', 'j', 'q') THEN 6 ELSE 3 END
