-- The counted records with active holds that expired before 1 September 2019.
-- uses: hold_ratios, active_holds
SELECT record_id, record_type_code, bib_record_id, count_active_holds, expired_holds,
       is_over AS is_reported,
       is_over AND count_active_holds - expired_holds <= threshold * total_count_copies
           AS is_false_alarm
FROM hold_ratios
JOIN (
    SELECT record_id, count(*) AS expired_holds
    FROM active_holds WHERE expires_gmt < TIMESTAMP '2019-09-01' GROUP BY ALL
) USING (record_id)
