-- When each baseline hold's delay ends.
-- uses: baseline_holds
SELECT id, is_frozen, placed_gmt, delay_days, delay_days AS interval_delay,
       placed_gmt + to_days(delay_days) AS not_wanted_before,
       coalesce(delay_days <> 0 AND not_wanted_before <= TIMESTAMP '2019-09-01 12:00:00', false)
           AS past_not_wanted_before,
       patron_record_id
FROM baseline_holds
