-- Both ratio reports as one table.
-- uses: volume_ratio_report, bib_ratio_report
SELECT 'volume' AS report, * FROM volume_ratio_report
UNION ALL BY NAME
SELECT 'bib' AS report, * EXCLUDE (bib_record_id, record_id) FROM bib_ratio_report
