-- Gapless serial numbers in work date, personnel number and id order.
SELECT id, row_number() OVER (ORDER BY work_date, personnel_no, id) AS row_no
FROM ledger
