-- The titles and holds that each threshold from 1 to 12 would report.
-- uses: hold_ratios
SELECT bcode2, tried::INT AS threshold, count(*) AS titles,
       count(*) FILTER (ratio_holds_to_copies > tried) AS titles_reported,
       coalesce(sum(count_active_holds) FILTER (ratio_holds_to_copies > tried), 0)::BIGINT
           AS holds_reported,
       titles_reported / titles AS share_reported
FROM (SELECT *, unnest(generate_series(1, 12)) AS tried FROM hold_ratios)
WHERE record_type_code = 'b' AND count_active_holds > 0 AND count_active_copies > 0
GROUP BY bcode2, tried
