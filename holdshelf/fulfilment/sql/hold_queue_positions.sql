-- Each active hold's place in the queue of its record.
-- uses: active_holds, active_copies_by_bib, active_copies_by_volume
SELECT id, record_id,
       row_number() OVER (PARTITION BY record_id ORDER BY placed_gmt NULLS LAST, id)
           AS queue_position,
       count(*) OVER (PARTITION BY record_id) AS queue_length,
       (queue_position - 1) // coalesce(of_title.count_active_copies, of_volume.count_active_copies)
           AS rounds_to_wait
FROM active_holds
LEFT JOIN active_copies_by_bib of_title
       ON of_title.bib_record_id = record_id AND record_type_code = 'b'
LEFT JOIN active_copies_by_volume of_volume
       ON volume_record_id = record_id AND record_type_code = 'j'
