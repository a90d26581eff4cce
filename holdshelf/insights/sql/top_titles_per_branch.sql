-- The ten titles with the most waiting patrons at each pickup branch.
-- uses: active_holds
SELECT pickup_location_code,
       row_number() OVER (branch ORDER BY patrons DESC, holds DESC, bib_record_id)::INT
           AS title_rank,
       bib_record_id, patrons, holds, holds / sum(holds) OVER branch AS share_of_branch
FROM (
    SELECT pickup_location_code, bib_record_id,
           count(DISTINCT patron_record_id) AS patrons, count(*) AS holds
    FROM active_holds
    WHERE pickup_location_code IS NOT NULL AND bib_record_id IS NOT NULL
    GROUP BY ALL
)
WINDOW branch AS (PARTITION BY pickup_location_code)
QUALIFY title_rank <= 10
