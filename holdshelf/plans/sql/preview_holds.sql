-- The first holds of the all-levels baseline.
-- uses: baseline_holds_all_levels
SELECT * FROM baseline_holds_all_levels ORDER BY id LIMIT 100
