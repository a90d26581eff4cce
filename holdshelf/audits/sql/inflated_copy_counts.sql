-- The held records with repeated links to active copies.
-- uses: hold_ratios, active_copies
SELECT record_id, record_type_code, count_active_holds, count_active_copies,
       distinct_active_copies,
       NOT is_over AND coalesce(
           count_active_holds
               / nullif(distinct_active_copies + coalesce(count_copies_on_order, 0), 0) > threshold,
           false
       ) AS hidden
FROM hold_ratios
JOIN (
    SELECT record_id, record_type_code, count(DISTINCT item_record_id) AS distinct_active_copies
    FROM (
        SELECT bib_record_id AS record_id, 'b' AS record_type_code, item_record_id
        FROM bib_record_item_record_link
        UNION ALL
        SELECT volume_record_id, 'j', item_record_id FROM volume_record_item_record_link
    )
    JOIN active_copies USING (item_record_id)
    GROUP BY ALL
) USING (record_id, record_type_code)
WHERE distinct_active_copies < count_active_copies
