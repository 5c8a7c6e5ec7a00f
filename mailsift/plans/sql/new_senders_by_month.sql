WITH s AS (SELECT "from", CAST(date_trunc('month', timezone('UTC', ingest_ts)) AS DATE) AS month
           FROM parsed_store WHERE "from" IS NOT NULL),
firsts AS (SELECT min(month) AS month FROM s GROUP BY "from")
SELECT f.month, f.new_senders, a.active_senders
FROM (SELECT month, count(*) AS new_senders FROM firsts GROUP BY month) f
JOIN (SELECT month, count(DISTINCT "from") AS active_senders FROM s GROUP BY month) a USING (month)
