-- The location codes that have a more frequent spelling.
WITH codes (table_name, code) AS (
    SELECT 'hold_request', pickup_location_code FROM hold_request
    UNION ALL SELECT 'patron_record', home_library_code FROM patron_record
    UNION ALL SELECT 'item_record', location_code FROM item_record
    UNION ALL SELECT 'order_record_cmf', location_code FROM order_record_cmf
), usual AS (
    SELECT lower(trim(code, ' ')) AS plain, code AS usual_code
    FROM codes
    GROUP BY code
    QUALIFY row_number() OVER (PARTITION BY plain ORDER BY count(*) DESC, code) = 1
)
SELECT table_name, code, count(*) AS row_count, usual_code
FROM codes JOIN usual ON plain = lower(trim(code, ' '))
WHERE code <> usual_code
GROUP BY ALL
