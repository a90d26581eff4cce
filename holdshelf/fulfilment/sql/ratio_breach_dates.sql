-- The first hold beyond the allowance of each reported title.
-- uses: active_holds, hold_ratios
SELECT record_id AS bib_record_id, total_count_copies * threshold AS allowed_holds,
       id AS breach_hold_id, placed_gmt AS breach_gmt,
       CASE WHEN placed_gmt > TIMESTAMP '2019-09-01 12:00:00' THEN 0
            ELSE date_sub('day', placed_gmt, TIMESTAMP '2019-09-01 12:00:00')
       END::INT AS days_in_breach
FROM active_holds JOIN hold_ratios USING (record_id, record_type_code)
WHERE record_type_code = 'b' AND is_over
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY placed_gmt NULLS LAST, id)
        = allowed_holds + 1
