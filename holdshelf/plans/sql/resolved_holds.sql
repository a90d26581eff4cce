-- Every hold with its patron's data, the type of its record and its title.
SELECT holds.*,
       patrons.ptype_code AS patron_ptype_code,
       patrons.home_library_code AS patron_home_library_code,
       patrons.expiration_date_gmt AS patron_expiration_date_gmt,
       patrons.block_until_date_gmt AS patron_block_until_date_gmt,
       patrons.owed_amt AS patron_owed_amt,
       patrons.activity_gmt AS patron_activity_gmt,
       records.record_type_code,
       records.record_num,
       titles.title AS bib_record_id
FROM hold_request holds
LEFT JOIN patron_record patrons ON patrons.record_id = holds.patron_record_id
LEFT JOIN record_metadata records ON records.id = holds.record_id
LEFT JOIN (
    SELECT 'b' AS kind, id, id AS title FROM record_metadata
    UNION ALL
    SELECT 'j', volume_record_id, min(bib_record_id) FROM bib_record_volume_record_link GROUP BY 2
    UNION ALL
    SELECT 'i', item_record_id, min(bib_record_id) FROM bib_record_item_record_link GROUP BY 2
) titles ON titles.id = records.id AND titles.kind = records.record_type_code
