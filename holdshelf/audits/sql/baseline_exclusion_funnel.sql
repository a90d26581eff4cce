-- The holds by the first rule that removes them.
-- uses: resolved_holds, active_patrons
SELECT outcome, count(*) AS holds, count(*) / (SELECT count(*) FROM hold_request) AS share
FROM (
    SELECT CASE WHEN coalesce(record_type_code NOT IN ('b', 'j'), true) THEN 'record_type'
                WHEN coalesce(is_ir OR is_ill, true) THEN 'inter_library'
                WHEN coalesce(is_frozen, true) THEN 'frozen'
                WHEN titles.record_id IS NULL THEN 'no_title'
                WHEN cataloging_date_gmt IS NULL THEN 'uncatalogued'
                WHEN bcode2 IS NULL OR bcode2 IN ('s', 'n') THEN 'material'
                WHEN patron_record_id IN (FROM active_patrons) THEN 'counted'
                ELSE 'patron_type' END AS outcome
    FROM resolved_holds LEFT JOIN bib_record titles ON titles.record_id = bib_record_id
)
GROUP BY outcome
