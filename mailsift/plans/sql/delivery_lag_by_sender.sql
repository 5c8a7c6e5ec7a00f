WITH l AS (SELECT *, (epoch_us(ingest_ts) - epoch_us(sent_ts)) / 1e6 AS lag
           FROM parsed_store WHERE sent_ts IS NOT NULL)
SELECT "from", count(*) AS mails, avg(lag) AS lag_mean, min(lag) AS lag_min, max(lag) AS lag_max
FROM l GROUP BY "from"
