-- The copies of a title's volume that are not linked to the title.
-- uses: active_copies
SELECT *,
       item_record_id IN (SELECT item_record_id FROM active_copies) AS is_active,
       (SELECT count(DISTINCT bib_record_id) FROM bib_record_item_record_link
        WHERE item_record_id = missing.item_record_id) AS linked_titles
FROM (
    SELECT DISTINCT bib_record_id, volume_record_id, item_record_id
    FROM bib_record_volume_record_link
    JOIN volume_record_item_record_link USING (volume_record_id)
    ANTI JOIN bib_record_item_record_link USING (bib_record_id, item_record_id)
    WHERE bib_record_id IS NOT NULL AND item_record_id IS NOT NULL
) missing
