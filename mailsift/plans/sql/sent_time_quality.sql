SELECT CAST(date_trunc('month', timezone('UTC', ingest_ts)) AS DATE) AS month,
       CASE WHEN corrupt_record IS NOT NULL THEN 'corrupt'
            WHEN time_sent IS NULL THEN 'missing'
            WHEN time_sent = '%{[x-received][1]}' THEN 'template'
            WHEN sent_ts IS NOT NULL THEN 'parsed'
            ELSE 'unreadable' END AS status,
       count(*) AS mails
FROM parsed_store GROUP BY 1, 2
