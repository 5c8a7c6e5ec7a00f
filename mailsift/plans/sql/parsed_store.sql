-- Stored documents parsed into typed columns; text that is not one JSON
-- object gives null fields and is kept in corrupt_record.
SELECT mail_id, ingest_ts, document,
       j->>'to' AS "to", j->>'from' AS "from", j->>'message' AS message,
       j->>'time_sent' AS time_sent, j->>'summary' AS summary,
       CAST(j->>'polarity' AS DOUBLE) AS polarity,
       CAST(j->>'subjectivity' AS DOUBLE) AS subjectivity,
       CASE WHEN j IS NULL THEN document END AS corrupt_record,
       try_strptime(regexp_extract(j->>'time_sent',
           '(\d{1,2} [A-Za-z]{3} \d{4}) (\d{1,2}:\d{1,2}:\d{1,2}) ([+-]\d{4})', 0),
           '%d %b %Y %H:%M:%S %z') AS sent_ts
FROM (SELECT mail_id, ingest_ts, message AS document,
             CASE WHEN json_valid(message)
                  THEN (CASE WHEN json_type(message) = 'OBJECT' THEN message::JSON END) END AS j
      FROM summary_docs)
