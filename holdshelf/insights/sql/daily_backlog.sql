-- The baseline holds of each pickup branch by day of placement, with running figures.
-- uses: baseline_holds
WITH placements AS (
    SELECT id, pickup_location_code, placed_gmt::DATE AS placed_date
    FROM baseline_holds
    WHERE pickup_location_code IS NOT NULL AND placed_gmt < TIMESTAMP '2019-09-02'
), calendar AS (
    SELECT pickup_location_code,
           unnest(generate_series(min(placed_date), DATE '2019-09-01', INTERVAL 1 DAY))::DATE
               AS placed_date
    FROM placements
    GROUP BY pickup_location_code
)
SELECT pickup_location_code, placed_date, count(id) AS placed,
       sum(count(id)) OVER days::BIGINT AS backlog,
       sum(count(id)) OVER (days RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS mean_7_days
FROM calendar LEFT JOIN placements USING (pickup_location_code, placed_date)
GROUP BY pickup_location_code, placed_date
WINDOW days AS (PARTITION BY pickup_location_code ORDER BY placed_date)
