-- Exact percentiles of the days waited, by material and level.
-- uses: baseline_holds
SELECT bcode2, record_type_code, len(waits) AS holds, list_avg(waits) AS mean_days,
       waits[(50 * len(waits) + 99) // 100] AS p50_days,
       waits[(90 * len(waits) + 99) // 100] AS p90_days,
       waits[(99 * len(waits) + 99) // 100] AS p99_days,
       waits[-1] AS max_days
FROM (
    SELECT bcode2, record_type_code,
           list_sort(list(date_sub('day', placed_gmt, TIMESTAMP '2019-09-01 12:00:00')::INT))
               AS waits
    FROM baseline_holds LEFT JOIN bib_record titles ON titles.record_id = bib_record_id
    WHERE placed_gmt <= TIMESTAMP '2019-09-01 12:00:00'
    GROUP BY ALL
)
