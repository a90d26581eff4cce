-- Each record's display key from its id and from its type and number.
-- uses: record_keys
SELECT id, display_key, record_type_code || record_num || 'a' AS metadata_key,
       coalesce(display_key = metadata_key, false) AS keys_agree
FROM record_metadata LEFT JOIN record_keys USING (id)
