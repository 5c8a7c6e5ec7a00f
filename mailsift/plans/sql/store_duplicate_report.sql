SELECT mail_id, count(*) AS copies, min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest,
       count(DISTINCT message) AS versions
FROM summary_docs GROUP BY mail_id HAVING count(*) >= 2
