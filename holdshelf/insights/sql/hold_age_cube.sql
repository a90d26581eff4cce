-- The baseline holds by age band, home library and material.
-- uses: baseline_holds
SELECT ['library_material', 'library', 'material', 'total']
           [grouping(patron_home_library_code, bcode2) + 1] AS level,
       patron_home_library_code, bcode2,
       count(*) AS holds, count(DISTINCT patron_record_id) AS patrons,
       count(*) FILTER (age <= 30) AS up_to_30,
       count(*) FILTER (age > 30 AND age <= 90) AS up_to_90,
       count(*) FILTER (age > 90 AND age <= 365) AS up_to_365,
       count(*) FILTER (age > 365) AS over_365,
       count(*) FILTER (age IS NULL) AS undated
FROM (
    SELECT patron_home_library_code, bcode2, patron_record_id,
           (epoch_us(TIMESTAMP '2019-09-01 12:00:00') - epoch_us(placed_gmt)) / 86400000000 AS age
    FROM baseline_holds LEFT JOIN bib_record titles ON titles.record_id = bib_record_id
)
GROUP BY CUBE (patron_home_library_code, bcode2)
HAVING count(*) > 0
