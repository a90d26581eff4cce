-- Each patron's runs of holds without a pause of more than 30 minutes.
WITH marked AS (
    SELECT *,
           placed_gmt > lag(placed_gmt) OVER (PARTITION BY patron_record_id ORDER BY placed_gmt)
                        + INTERVAL 30 MINUTES AS follows_pause
    FROM hold_request
    WHERE patron_record_id IS NOT NULL AND placed_gmt IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (follows_pause) OVER (PARTITION BY patron_record_id ORDER BY placed_gmt)
               AS visit
    FROM marked
)
SELECT patron_record_id, min(placed_gmt) AS first_placed_gmt, max(placed_gmt) AS last_placed_gmt,
       count(*) AS holds, min(id) AS smallest_id
FROM numbered
GROUP BY patron_record_id, visit
