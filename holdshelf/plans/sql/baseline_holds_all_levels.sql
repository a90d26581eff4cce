-- Local, unfrozen holds on records of any type, without those on uncatalogued titles.
-- uses: resolved_holds
SELECT holds.*
FROM resolved_holds holds
ANTI JOIN bib_record titles
       ON titles.record_id = holds.bib_record_id AND titles.cataloging_date_gmt IS NULL
WHERE NOT (is_ir OR is_ill OR is_frozen)
