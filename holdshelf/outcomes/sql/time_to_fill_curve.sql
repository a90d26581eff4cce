-- The share of each material's holds that is still unfilled at each age at which one was filled.
-- uses: baseline_holds, snapshot_changes
WITH watched AS (
    SELECT bcode2, outcome,
           DATE '2019-09-01' - placed_gmt::DATE AS first_age,
           coalesce(closed_date, DATE '2019-09-29') - placed_gmt::DATE AS last_age
    FROM baseline_holds
    LEFT JOIN snapshot_changes USING (id)
    LEFT JOIN bib_record titles ON titles.record_id = bib_record_id
    WHERE placed_gmt <= TIMESTAMP '2019-09-01 12:00:00' AND outcome IS DISTINCT FROM 'unknown'
), ages AS (
    SELECT bcode2, age::INT AS age_days, count(*) AS at_risk,
           count(*) FILTER (outcome = 'filled' AND age = last_age) AS filled
    FROM (SELECT *, unnest(generate_series(first_age, last_age)) AS age FROM watched)
    GROUP BY ALL
)
-- The factors are multiplied strictly in order, so that the last digits agree too.
SELECT *, list_reduce(
    list(1 - filled / at_risk) OVER (PARTITION BY bcode2 ORDER BY age_days), lambda a, b: a * b
) AS share_unfilled
FROM ages WHERE filled > 0
