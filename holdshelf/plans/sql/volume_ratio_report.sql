-- The volumes over their ratio threshold, once per label.
-- uses: hold_ratios, record_keys
SELECT title.display_key AS bib_num, volume.display_key AS vol_num, field_content AS vol,
       count_active_holds, count_active_copies,
       coalesce(count_copies_on_order, 0) AS count_copies_on_order,
       total_count_copies, ratio_holds_to_copies, bcode2
FROM hold_ratios
LEFT JOIN record_keys title ON title.id = bib_record_id
LEFT JOIN record_keys volume ON volume.id = record_id
LEFT JOIN (FROM varfield WHERE varfield_type_code = 'v') USING (record_id)
WHERE record_type_code = 'j' AND is_over
