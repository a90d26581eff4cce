-- The baseline without the holds on reported titles.
-- uses: baseline_holds, bib_ratio_report
SELECT * FROM baseline_holds ANTI JOIN bib_ratio_report USING (record_id)
