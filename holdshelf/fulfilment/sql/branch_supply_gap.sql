-- The active title holds and shelved copies of each wanted title, by branch.
-- uses: active_holds, active_copies
WITH demand AS (
    SELECT bib_record_id, pickup_location_code AS location_code, count(*) AS holds
    FROM active_holds
    WHERE record_type_code = 'b' AND pickup_location_code IS NOT NULL
    GROUP BY ALL
), supply AS (
    SELECT bib_record_id, location_code, count(DISTINCT item_record_id) AS copies
    FROM bib_record_item_record_link
    JOIN active_copies USING (item_record_id)
    SEMI JOIN demand USING (bib_record_id)
    WHERE item_status_code = '-' AND location_code IS NOT NULL
    GROUP BY ALL
)
SELECT bib_record_id, location_code, coalesce(holds, 0) AS wanted,
       coalesce(copies, 0) AS available, wanted - available AS gap
FROM demand FULL JOIN supply USING (bib_record_id, location_code)
