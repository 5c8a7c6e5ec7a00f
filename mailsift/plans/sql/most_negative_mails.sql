WITH scored AS (SELECT * FROM parsed_store WHERE polarity IS NOT NULL),
first AS (
  SELECT mail_id, arg_min(ingest_ts, (ingest_ts, document)) AS ingest_ts,
         arg_min("from", (ingest_ts, document)) AS "from",
         arg_min(polarity, (ingest_ts, document)) AS polarity,
         arg_min(subjectivity, (ingest_ts, document)) AS subjectivity,
         arg_min(summary, (ingest_ts, document)) AS summary
  FROM scored GROUP BY mail_id)
SELECT CAST(row_number() OVER (ORDER BY polarity ASC, subjectivity DESC NULLS LAST, mail_id ASC) AS INTEGER)
         AS position, mail_id, ingest_ts, "from", polarity, subjectivity, summary
FROM first ORDER BY position LIMIT 20
