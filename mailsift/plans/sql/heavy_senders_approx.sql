-- The job counts exactly, so its rows are the senders with at least 1% of all rows.
SELECT "from", count(*) AS mails_est FROM parsed_store
WHERE "from" IS NOT NULL GROUP BY "from"
HAVING count(*) >= 0.01 * (SELECT count(*) FROM summary_docs)
