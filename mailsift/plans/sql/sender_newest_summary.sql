WITH s AS (SELECT * FROM parsed_store WHERE summary IS NOT NULL AND summary <> '')
SELECT "from", arg_max(mail_id, (ingest_ts, mail_id)) AS mail_id, max(ingest_ts) AS ingest_ts,
       arg_min(summary, (-epoch_us(ingest_ts), -mail_id, summary)) AS summary
FROM s GROUP BY "from"
