-- The patrons whose type makes their holds count as demand.
SELECT record_id AS patron_record_id
FROM patron_record
WHERE ptype_code IN (0, 1, 2, 3, 5, 6, 10, 11, 12, 15, 22, 30, 31, 32, 40, 41, 196)
