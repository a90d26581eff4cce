-- The copies whose calendar age in transit is 60 days or more, or unknown.
-- uses: baseline_holds
SELECT *,
       (SELECT count(*) FROM baseline_holds
        WHERE bib_record_id = travelling.bib_record_id) AS waiting_holds
FROM (
    SELECT record_id AS item_record_id, location_code,
           (360 * year(since) + 30 * month(since) + day(since))::INT AS age_days,
           (SELECT min(bib_record_id) FROM bib_record_item_record_link links
            WHERE links.item_record_id = copies.record_id) AS bib_record_id
    FROM item_record copies
    JOIN (
        SELECT id, age(TIMESTAMP '2019-09-01', record_last_updated_gmt) AS since
        FROM record_metadata
    ) ON id = record_id
    WHERE NOT is_suppressed AND item_status_code = 't'
) travelling
WHERE age_days >= 60 OR age_days IS NULL
