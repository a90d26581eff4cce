-- The titles that can reach each other through shared copies and volumes.
-- uses: baseline_holds, active_copies
WITH RECURSIVE links AS (
    SELECT bib_record_id AS title, min(bib_record_id) OVER (PARTITION BY item_record_id) AS other
    FROM bib_record_item_record_link WHERE item_record_id IS NOT NULL
    UNION
    SELECT bib_record_id, min(bib_record_id) OVER (PARTITION BY volume_record_id)
    FROM bib_record_volume_record_link WHERE volume_record_id IS NOT NULL
), ties AS (
    SELECT unnest([title, other]) AS here, unnest([other, title]) AS there
    FROM links WHERE title <> other
), reached (title, start) AS (
    SELECT here, here FROM ties GROUP BY here HAVING here < min(there)
    UNION
    SELECT there, start FROM reached JOIN ties ON here = title WHERE there > start
), members AS (
    SELECT title AS bib_record_id, min(start) AS group_id FROM reached GROUP BY ALL
)
SELECT bib_record_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_titles,
       coalesce(holds, 0) AS group_holds, coalesce(copies, 0) AS group_active_copies
FROM members
LEFT JOIN (
    SELECT group_id, count(*) AS holds
    FROM members JOIN baseline_holds USING (bib_record_id) GROUP BY ALL
) USING (group_id)
LEFT JOIN (
    SELECT group_id, count(DISTINCT item_record_id) AS copies
    FROM members
    JOIN bib_record_item_record_link USING (bib_record_id)
    JOIN active_copies USING (item_record_id)
    GROUP BY ALL
) USING (group_id)
