-- The outcomes of the baseline holds by pickup branch and reported problem.
-- uses: baseline_holds, problem_holds, snapshot_changes
SELECT *, filled / holds AS fill_rate, cancelled / holds AS cancellation_rate
FROM (
    SELECT pickup_location_code,
           CASE WHEN no_active_copy THEN 'no_active_copy' WHEN over_ratio THEN 'over_ratio'
                WHEN unfilled THEN 'unfilled' ELSE 'none' END AS problem,
           count(*) AS holds,
           count(*) FILTER (outcome = 'filled') AS filled,
           count(*) FILTER (outcome = 'cancelled') AS cancelled,
           count(*) FILTER (outcome = 'expired') AS expired,
           count(*) FILTER (outcome = 'unknown') AS unknown,
           count(*) FILTER (outcome IS NULL) AS waiting
    FROM baseline_holds LEFT JOIN problem_holds USING (id) LEFT JOIN snapshot_changes USING (id)
    GROUP BY ALL
)
