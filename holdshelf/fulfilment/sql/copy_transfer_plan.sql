-- The nth spare copy of each title, sent to its nth uncovered hold.
-- uses: branch_supply_gap
WITH units AS (
    SELECT bib_record_id, location_code, gap,
           row_number() OVER (
               PARTITION BY bib_record_id, sign(gap) ORDER BY abs(gap) DESC, location_code
           ) AS nth
    FROM (SELECT *, unnest(range(abs(gap))) FROM branch_supply_gap)
)
SELECT bib_record_id, spare.location_code AS from_location_code,
       uncovered.location_code AS to_location_code, count(*) AS copies
FROM units spare JOIN units uncovered USING (bib_record_id, nth)
WHERE spare.gap < 0 AND uncovered.gap > 0
GROUP BY ALL
