-- The active copies that were due before 1 September 2019 and that an active hold waits for.
-- uses: baseline_holds_all_levels, active_patrons, active_copies
WITH suits (record_type_code, record_id, item_record_id) AS (
    SELECT 'i', record_id, record_id FROM item_record
    UNION SELECT 'j', volume_record_id, item_record_id FROM volume_record_item_record_link
    UNION SELECT 'b', bib_record_id, item_record_id FROM bib_record_item_record_link
)
SELECT item_record_id, loans.patron_record_id, location_code,
       (DATE '2019-09-01' - due_date_gmt::DATE)::INT AS days_overdue,
       count(*) AS waiting_holds,
       first(id ORDER BY placed_gmt NULLS LAST, id) AS first_hold_id
FROM (FROM baseline_holds_all_levels SEMI JOIN active_patrons USING (patron_record_id))
JOIN suits USING (record_type_code, record_id)
JOIN checkout loans USING (item_record_id)
JOIN active_copies USING (item_record_id)
WHERE due_date_gmt < TIMESTAMP '2019-09-01'
GROUP BY ALL
