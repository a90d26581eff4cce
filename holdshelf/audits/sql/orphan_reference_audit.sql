-- The null, unknown and deleted ids in each column of record ids.
WITH ids (table_name, column_name, ids) AS (
    SELECT 'hold_request', unnest(['record_id', 'patron_record_id']),
           unnest([list(record_id), list(patron_record_id)])
    FROM hold_request
    UNION ALL SELECT 'patron_record', 'record_id', list(record_id) FROM patron_record
    UNION ALL SELECT 'bib_record', 'record_id', list(record_id) FROM bib_record
    UNION ALL SELECT 'item_record', 'record_id', list(record_id) FROM item_record
    UNION ALL SELECT 'varfield', 'record_id', list(record_id) FROM varfield
    UNION ALL
    SELECT 'order_record_cmf', 'order_record_id', list(order_record_id) FROM order_record_cmf
    UNION ALL
    SELECT 'order_record_received', 'order_record_id', list(order_record_id)
    FROM order_record_received
    UNION ALL
    SELECT 'bib_record_item_record_link', unnest(['bib_record_id', 'item_record_id']),
           unnest([list(bib_record_id), list(item_record_id)])
    FROM bib_record_item_record_link
    UNION ALL
    SELECT 'bib_record_volume_record_link', unnest(['bib_record_id', 'volume_record_id']),
           unnest([list(bib_record_id), list(volume_record_id)])
    FROM bib_record_volume_record_link
    UNION ALL
    SELECT 'volume_record_item_record_link', unnest(['volume_record_id', 'item_record_id']),
           unnest([list(volume_record_id), list(item_record_id)])
    FROM volume_record_item_record_link
    UNION ALL
    SELECT 'bib_record_order_record_link', unnest(['bib_record_id', 'order_record_id']),
           unnest([list(bib_record_id), list(order_record_id)])
    FROM bib_record_order_record_link
)
SELECT table_name, column_name,
       count(is_row) AS row_count,
       count(is_row) - count(named_id) AS null_rows,
       count(named_id) FILTER (id IS NULL) AS unknown_rows,
       count(DISTINCT named_id) FILTER (id IS NULL) AS unknown_ids,
       count(deletion_date_gmt) AS deleted_rows
FROM (SELECT table_name, column_name FROM ids)
LEFT JOIN (
    SELECT table_name, column_name, unnest(ids) AS named_id, true AS is_row FROM ids
) USING (table_name, column_name)
LEFT JOIN record_metadata ON id = named_id
GROUP BY ALL
