-- The newest edition of each replaced title, found by walking back from the ends of the chains.
-- uses: typed_keys, baseline_holds, active_copies_by_bib
WITH RECURSIVE steps AS (
    SELECT record_id AS title, min(named_id) AS successor
    FROM typed_keys SEMI JOIN bib_record USING (record_id)
    WHERE varfield_type_code = 'w' AND named_id IN (SELECT record_id FROM bib_record)
    GROUP BY ALL
), chains (title, newest, hops) AS (
    SELECT title, successor, 1 FROM steps WHERE successor NOT IN (SELECT title FROM steps)
    UNION ALL
    SELECT steps.title, newest, hops + 1 FROM steps JOIN chains ON chains.title = successor
)
SELECT title AS bib_record_id, newest AS final_bib_record_id, hops,
       (SELECT count(*) FROM baseline_holds holds WHERE holds.bib_record_id = title)
           AS waiting_holds,
       CASE WHEN newest IS NOT NULL THEN coalesce(count_active_copies, 0) END
           AS final_active_copies
FROM steps
LEFT JOIN chains USING (title)
LEFT JOIN active_copies_by_bib copies ON copies.bib_record_id = newest
