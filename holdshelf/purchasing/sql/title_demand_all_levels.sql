-- Each title's active holds of all levels against its copies.
-- uses: baseline_holds_all_levels, active_patrons, active_copies_by_bib, copies_on_order
-- uses: bib_ratio_report
SELECT bib_record_id, title_holds, volume_holds, item_holds,
       coalesce(count_active_copies, 0) + coalesce(count_copies_on_order, 0) AS total_count_copies,
       (title_holds + volume_holds + item_holds) / nullif(total_count_copies, 0) AS combined_ratio,
       (count_active_copies > 0
        AND bib_record_id NOT IN (SELECT bib_record_id FROM bib_ratio_report)
        AND combined_ratio
            > CASE WHEN bcode2 = 'g' THEN 9 WHEN bcode2 IN ('i', 'j', 'q') THEN 6 ELSE 3 END
       ) IS TRUE AS missed_by_report
FROM (
    SELECT bib_record_id,
           count(*) FILTER (record_type_code = 'b') AS title_holds,
           count(*) FILTER (record_type_code = 'j') AS volume_holds,
           count(*) FILTER (record_type_code = 'i') AS item_holds
    FROM baseline_holds_all_levels SEMI JOIN active_patrons USING (patron_record_id)
    GROUP BY ALL
)
JOIN bib_record ON record_id = bib_record_id
LEFT JOIN active_copies_by_bib USING (bib_record_id)
LEFT JOIN copies_on_order USING (bib_record_id)
WHERE bcode2 NOT IN ('s', 'n')
