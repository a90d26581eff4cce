-- The volumes and copies with several titles.
SELECT level, record_id, len(title_ids) AS titles, title_ids[1] AS chosen_bib_record_id,
       array_to_string(title_ids[2:], ',') AS other_bib_record_ids,
       (SELECT count(*) FROM hold_request WHERE record_id = children.record_id) AS holds
FROM (
    SELECT level, record_id, list_sort(list(DISTINCT bib_record_id)) AS title_ids
    FROM (
        SELECT 'volume' AS level, volume_record_id AS record_id, bib_record_id
        FROM bib_record_volume_record_link
        UNION ALL
        SELECT 'item', item_record_id, bib_record_id FROM bib_record_item_record_link
    )
    WHERE record_id IS NOT NULL AND bib_record_id IS NOT NULL
    GROUP BY ALL
) children
WHERE len(title_ids) > 1
