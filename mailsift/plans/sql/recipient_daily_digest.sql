WITH first AS (
    SELECT * FROM parsed_store
    QUALIFY row_number() OVER (PARTITION BY mail_id ORDER BY ingest_ts, document) = 1),
sent AS (
    SELECT DISTINCT mail_id, ingest_ts, coalesce("from", '') || ': ' || summary AS entry,
           unnest(list_transform(regexp_extract_all("to", '[\p{L}\p{N}._%+-]+@[\p{L}\p{N}.-]+'), lambda x: lower(x)))
               AS recipient
    FROM first WHERE summary <> '')
SELECT recipient, CAST(ingest_ts AS DATE) AS day, 'SUMMARY' AS subject, count(*) AS mails,
       string_agg(entry, E'\n' ORDER BY ingest_ts, mail_id) AS body
FROM sent GROUP BY recipient, CAST(ingest_ts AS DATE)
