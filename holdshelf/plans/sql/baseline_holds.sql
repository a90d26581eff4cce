-- The baseline of title and volume holds.
-- uses: baseline_holds_all_levels
SELECT * FROM baseline_holds_all_levels WHERE record_type_code IN ('b', 'j')
