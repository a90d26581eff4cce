-- The best stocked title of the same name, for each held title without an active copy.
-- uses: bib_hold_counts, active_copies_by_bib
WITH names AS (
    SELECT record_id,
           trim(regexp_replace(lower(field_content), '[ \t\r\n]+', ' ', 'g'), ' ') AS name
    FROM varfield
    WHERE varfield_type_code = 't' AND name <> ''
), matches AS (
    SELECT DISTINCT needy.bib_record_id, count_active_holds,
           stocked.bib_record_id AS substitute_bib_record_id,
           (stocked.bcode2 = needy.bcode2) IS TRUE AS same_material,
           stocked.count_active_copies AS substitute_active_copies
    FROM (FROM bib_hold_counts JOIN names USING (record_id)) needy
    JOIN (
        FROM active_copies_by_bib
        JOIN bib_record ON record_id = bib_record_id
        JOIN names USING (record_id)
    ) stocked USING (name)
    WHERE count_active_holds > 0 AND needy.count_active_copies = 0
)
SELECT bib_record_id, count_active_holds, count(*) OVER (PARTITION BY bib_record_id) AS candidates,
       substitute_bib_record_id, same_material, substitute_active_copies
FROM matches
QUALIFY row_number() OVER (
    PARTITION BY bib_record_id
    ORDER BY same_material DESC, substitute_active_copies DESC, substitute_bib_record_id
) = 1
