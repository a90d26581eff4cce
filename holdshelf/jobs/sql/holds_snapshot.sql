-- All holds under the date of their export.
SELECT DATE '2019-09-01' AS snapshot_date, * FROM hold_request
