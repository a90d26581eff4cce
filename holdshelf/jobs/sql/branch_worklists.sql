-- The unfilled holds by home branch, with their notes on one line.
-- uses: unfilled_holds
SELECT coalesce(nullif(lower(trim(patron_home_library_code, ' ')), ''), 'unknown') AS branch,
       id, bib_num, patron_record_id, placed_gmt, days_waiting,
       nullif(regexp_replace(note, '[\r\n]', ' ', 'g'), '') AS note
FROM unfilled_holds JOIN (SELECT id, note FROM hold_request) USING (id)
