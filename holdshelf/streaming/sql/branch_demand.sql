-- The holds placed per pickup branch in the seven days from each midnight.
SELECT pickup_location_code, (placed_gmt::DATE - days_back)::TIMESTAMP AS window_start,
       (placed_gmt::DATE - days_back + 7)::TIMESTAMP AS window_end,
       count(*) AS holds,
       count(*) FILTER (is_frozen) AS frozen_holds,
       count(*) FILTER (is_ir OR is_ill) AS inter_library_holds
FROM (SELECT *, unnest(range(7))::INT AS days_back FROM hold_request WHERE placed_gmt IS NOT NULL)
GROUP BY ALL
