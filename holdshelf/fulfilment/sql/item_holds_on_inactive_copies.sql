-- The holds on inactive copies, with the best active copy of the same title.
-- uses: baseline_holds_all_levels, active_copies
SELECT id, record_id, bib_record_id, held.item_status_code,
       count(DISTINCT item_record_id) AS other_active_copies,
       coalesce(min(item_record_id) FILTER (others.location_code = pickup_location_code),
                min(item_record_id)) AS suggested_item_record_id
FROM baseline_holds_all_levels
LEFT JOIN item_record held USING (record_id)
LEFT JOIN (
    FROM bib_record_item_record_link JOIN active_copies USING (item_record_id)
) AS others USING (bib_record_id)
WHERE record_type_code = 'i' AND record_id NOT IN (SELECT item_record_id FROM active_copies)
GROUP BY ALL
