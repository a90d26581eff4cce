-- The baseline holds that count as demand.
-- uses: baseline_holds, active_patrons
SELECT * FROM baseline_holds SEMI JOIN active_patrons USING (patron_record_id)
