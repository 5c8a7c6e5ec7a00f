SELECT mail_id, arg_min(ingest_ts, (ingest_ts, message)) AS ingest_ts,
       arg_min(message, (ingest_ts, message)) AS message
FROM summary_docs GROUP BY mail_id
