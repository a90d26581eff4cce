-- Each volume hold with its title's key and the volume's labels.
-- uses: baseline_holds
SELECT holds.id, record_id, title.record_type_code || title.record_num || 'a' AS bib_record_num,
       field_content AS volume_number
FROM baseline_holds holds
JOIN record_metadata title ON title.id = holds.bib_record_id
LEFT JOIN (FROM varfield WHERE varfield_type_code = 'v') USING (record_id)
WHERE holds.record_type_code = 'j'
