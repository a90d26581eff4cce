-- The sets of three or more titles that at least five patrons wait for.
-- uses: active_holds
WITH RECURSIVE baskets AS (
    SELECT DISTINCT patron_record_id, bib_record_id FROM active_holds
), occurrences (patron_record_id, titles) AS (
    SELECT patron_record_id, [bib_record_id] FROM baskets
    UNION ALL
    SELECT patron_record_id, list_append(titles, bib_record_id)
    FROM occurrences JOIN baskets USING (patron_record_id)
    WHERE bib_record_id > titles[-1]
    QUALIFY count(*) OVER (PARTITION BY titles, bib_record_id) >= 5
)
SELECT array_to_string(titles, ',') AS bib_record_ids, len(titles)::INT AS set_size,
       count(*) AS patrons
FROM occurrences
WHERE len(titles) >= 3
GROUP BY titles
