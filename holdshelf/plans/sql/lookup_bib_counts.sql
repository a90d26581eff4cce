-- The title counts behind each key that staff typed.
-- uses: typed_keys, bib_hold_counts
SELECT DISTINCT field_content AS typed_key, named_id AS bib_record_id,
       counts.record_id IS NOT NULL AS found,
       bcode2, count_active_holds, count_active_copies, count_copies_on_order
FROM typed_keys LEFT JOIN bib_hold_counts counts ON counts.record_id = named_id
WHERE varfield_type_code = 'k'
