-- Half of all needed copies, given out by pressure. Pressures are compared to 24 decimal places.
-- uses: hold_ratios
WITH needed AS (
    SELECT bib_record_id, count_active_holds, threshold, total_count_copies,
           unnest(range(total_count_copies, ceil(count_active_holds / threshold)::BIGINT)) AS copies
    FROM hold_ratios
    WHERE record_type_code = 'b' AND is_over
), decided AS (
    SELECT *,
           row_number() OVER (
               ORDER BY count_active_holds * 1000000000000000000000000 // (threshold * copies) DESC,
                        bib_record_id
           ) <= count(*) OVER () // 2 AS is_bought
    FROM needed
)
SELECT bib_record_id, count(*) FILTER (is_bought) AS copies_added,
       count_active_holds / (total_count_copies + copies_added) AS ratio_after,
       ratio_after > threshold AS still_reported
FROM decided
GROUP BY bib_record_id, count_active_holds, threshold, total_count_copies
