-- All baseline holds and the active ones, per held record.
-- uses: baseline_holds, active_patrons
SELECT record_id, record_type_code, bib_record_id,
       count(*) AS count_holds,
       count(active.patron_record_id) AS count_active_holds
FROM baseline_holds holds
LEFT JOIN active_patrons active ON active.patron_record_id = holds.patron_record_id
GROUP BY ALL
