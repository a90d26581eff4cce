-- Each title's span of appearances in the report history.
-- uses: ratio_history
SELECT bib_record_id, min(report_date) AS first_reported, max(report_date) AS last_reported,
       count(*)::INT AS times_reported, arg_max(ratio_holds_to_copies, report_date) AS last_ratio,
       last_reported = DATE '2019-09-01' AS is_open
FROM ratio_history
GROUP BY bib_record_id
