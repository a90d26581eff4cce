-- The local, unfrozen holds on each uncatalogued title and its volumes.
-- uses: resolved_holds, copies_on_order
SELECT bib_record_id, bcode2, count(*) AS holds, count(DISTINCT patron_record_id) AS patrons,
       min(placed_gmt) AS oldest_placed_gmt,
       coalesce(max(count_copies_on_order), 0) AS count_copies_on_order
FROM resolved_holds
JOIN bib_record titles ON titles.record_id = bib_record_id
LEFT JOIN copies_on_order USING (bib_record_id)
WHERE record_type_code IN ('b', 'j') AND NOT (is_ir OR is_ill OR is_frozen)
  AND cataloging_date_gmt IS NULL
GROUP BY ALL
