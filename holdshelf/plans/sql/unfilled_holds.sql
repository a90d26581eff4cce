-- The baseline holds placed more than 90 days before noon on 1 September 2019.
-- uses: baseline_holds, record_keys
SELECT holds.id, display_key AS bib_num, record_id, record_type_code, patron_record_id,
       patron_home_library_code, placed_gmt,
       (waited // 86400000000)::INT AS days_waiting,
       waited > (90 + coalesce(delay_days, 0)::HUGEINT) * 86400000000 AS unfilled_after_delay
FROM (
    SELECT *, epoch_us(TIMESTAMP '2019-09-01 12:00:00') - epoch_us(placed_gmt) AS waited
    FROM baseline_holds
) holds
LEFT JOIN record_keys ON record_keys.id = bib_record_id
WHERE waited > 90 * 86400000000
