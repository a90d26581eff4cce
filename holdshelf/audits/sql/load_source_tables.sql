-- The size, keys and repeated rows of each source table.
WITH profiles (table_name, row_count, keys, distinct_keys, distinct_rows) AS (
    SELECT 'hold_request', count(*), count(#1), count(DISTINCT #1), count(DISTINCT whole)
    FROM hold_request whole
    UNION ALL
    SELECT 'record_metadata', count(*), count(#1), count(DISTINCT #1), count(DISTINCT whole)
    FROM record_metadata whole
    UNION ALL
    SELECT 'patron_record', count(*), count(#1), count(DISTINCT #1), count(DISTINCT whole)
    FROM patron_record whole
    UNION ALL
    SELECT 'bib_record', count(*), count(#1), count(DISTINCT #1), count(DISTINCT whole)
    FROM bib_record whole
    UNION ALL
    SELECT 'item_record', count(*), count(#1), count(DISTINCT #1), count(DISTINCT whole)
    FROM item_record whole
    UNION ALL
    SELECT 'order_record_cmf', count(*), count(#1), count(DISTINCT #1), count(DISTINCT whole)
    FROM order_record_cmf whole
    UNION ALL
    SELECT 'order_record_received', count(*), count(#1), count(DISTINCT #1), count(DISTINCT whole)
    FROM order_record_received whole
    UNION ALL
    SELECT 'varfield', count(*), count(#1), count(DISTINCT #1), count(DISTINCT whole)
    FROM varfield whole
    UNION ALL
    SELECT 'bib_record_item_record_link', count(*), count(#1), count(DISTINCT #1),
           count(DISTINCT whole)
    FROM bib_record_item_record_link whole
    UNION ALL
    SELECT 'bib_record_volume_record_link', count(*), count(#1), count(DISTINCT #1),
           count(DISTINCT whole)
    FROM bib_record_volume_record_link whole
    UNION ALL
    SELECT 'volume_record_item_record_link', count(*), count(#1), count(DISTINCT #1),
           count(DISTINCT whole)
    FROM volume_record_item_record_link whole
    UNION ALL
    SELECT 'bib_record_order_record_link', count(*), count(#1), count(DISTINCT #1),
           count(DISTINCT whole)
    FROM bib_record_order_record_link whole
)
SELECT table_name, row_count, row_count - keys AS null_keys, distinct_keys,
       row_count - distinct_rows AS repeated_rows
FROM profiles
