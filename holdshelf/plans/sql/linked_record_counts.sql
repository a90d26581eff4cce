-- The copy and volume links of each held title.
-- uses: baseline_holds, record_keys
SELECT bib_record_id, record_key AS bib_record_num, record_type_code,
       count(item_record_id) AS count_items_linked,
       count(volume_record_id) AS count_volumes_linked
FROM (SELECT DISTINCT bib_record_id, record_type_code FROM baseline_holds)
LEFT JOIN record_keys ON id = bib_record_id
LEFT JOIN (
    FROM bib_record_item_record_link UNION ALL BY NAME FROM bib_record_volume_record_link
) USING (bib_record_id)
GROUP BY ALL
