-- The holds that differ between the exports of 1 and 29 September 2019.
WITH differences AS (
    SELECT id, a.id IS NULL AS is_placed, b.id IS NULL AS is_gone,
           if(is_gone, a.record_id, b.record_id) AS record_id,
           if(is_gone, a.patron_record_id, b.patron_record_id) AS patron_record_id,
           concat_ws(',',
               if(a.record_id IS DISTINCT FROM b.record_id, 'record_id', NULL),
               if(a.patron_record_id IS DISTINCT FROM b.patron_record_id, 'patron_record_id', NULL),
               if(a.is_ir IS DISTINCT FROM b.is_ir, 'is_ir', NULL),
               if(a.is_ill IS DISTINCT FROM b.is_ill, 'is_ill', NULL),
               if(a.is_frozen IS DISTINCT FROM b.is_frozen, 'is_frozen', NULL),
               if(a.placed_gmt IS DISTINCT FROM b.placed_gmt, 'placed_gmt', NULL),
               if(a.delay_days IS DISTINCT FROM b.delay_days, 'delay_days', NULL),
               if(a.pickup_location_code IS DISTINCT FROM b.pickup_location_code,
                  'pickup_location_code', NULL),
               if(a.expires_gmt IS DISTINCT FROM b.expires_gmt, 'expires_gmt', NULL),
               if(a.note IS DISTINCT FROM b.note, 'note', NULL)
           ) AS differing
    FROM hold_request a FULL JOIN hold_request_later b USING (id)
), closures AS (
    SELECT hold_id, outcome_code, closed_date_gmt::DATE AS closed_date
    FROM hold_closure
    WHERE outcome_code IN ('filled', 'cancelled', 'expired')
      AND closed_date BETWEEN '2019-09-01' AND '2019-09-29'
    QUALIFY row_number() OVER (PARTITION BY hold_id ORDER BY closed_date_gmt DESC, id DESC) = 1
)
SELECT id, CASE WHEN is_placed THEN 'placed' WHEN is_gone THEN 'gone' ELSE 'changed' END AS change,
       if(is_placed OR is_gone, NULL, differing) AS changed_columns, record_id, patron_record_id,
       if(is_gone, coalesce(outcome_code, 'unknown'), NULL) AS outcome,
       if(is_gone, closed_date, NULL) AS closed_date
FROM differences LEFT JOIN closures ON hold_id = id
WHERE is_placed OR is_gone OR differing <> ''
