-- The five titles whose audience is most like each title's own.
-- uses: active_holds
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY bib_record_id) AS patrons
    FROM (SELECT DISTINCT bib_record_id, patron_record_id FROM active_holds)
), pairs AS (
    SELECT own.bib_record_id, other.bib_record_id AS other_bib_record_id,
           count(*) AS shared_patrons,
           count(*) / (max(own.patrons + other.patrons) - count(*)) AS similarity
    FROM audiences own JOIN audiences other USING (patron_record_id)
    WHERE own.bib_record_id <> other.bib_record_id
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT bib_record_id,
       row_number() OVER (
           PARTITION BY bib_record_id
           ORDER BY similarity DESC, shared_patrons DESC, other_bib_record_id
       )::INT AS neighbour_rank,
       other_bib_record_id, shared_patrons, similarity
FROM pairs
QUALIFY neighbour_rank <= 5
