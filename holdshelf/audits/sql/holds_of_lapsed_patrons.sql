-- The patrons with active holds and an expired, blocked or dormant card.
-- uses: active_holds
SELECT patron_record_id, patron_home_library_code, patron_owed_amt,
       (patron_expiration_date_gmt < TIMESTAMP '2019-09-01 12:00:00') IS TRUE AS is_expired,
       (patron_block_until_date_gmt > TIMESTAMP '2019-09-01 12:00:00') IS TRUE AS is_blocked,
       (patron_activity_gmt < TIMESTAMP '2018-09-01 12:00:00') IS TRUE AS is_dormant,
       count(*) AS active_holds, count(DISTINCT bib_record_id) AS titles
FROM active_holds
WHERE is_expired OR is_blocked OR is_dormant
GROUP BY ALL
