-- Accounts with more than 0.1% of all ledger rows (exact counts).
SELECT account_id, count(*) AS est_postings FROM ledger GROUP BY account_id
HAVING count(*) > 0.001 * (SELECT count(*) FROM ledger)
