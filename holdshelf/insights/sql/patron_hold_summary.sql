-- Each patron's holds and usual pickup branch.
SELECT patron_record_id, ptype_code, count(*) AS holds, count(DISTINCT own.record_id) AS records,
       count(*) FILTER (is_frozen) AS frozen_holds,
       count(*) FILTER (delay_days > 0) AS delayed_holds,
       count(*) FILTER (placed_gmt < TIMESTAMP '2019-06-03 12:00:00') AS old_holds,
       (SELECT pickup_location_code FROM hold_request
        WHERE patron_record_id = own.patron_record_id AND pickup_location_code IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS usual_pickup_code
FROM hold_request own LEFT JOIN patron_record patrons ON patrons.record_id = patron_record_id
WHERE patron_record_id IS NOT NULL
GROUP BY patron_record_id, ptype_code
