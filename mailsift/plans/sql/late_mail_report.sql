WITH l AS (SELECT *, epoch_us(ingest_ts) - epoch_us(sent_ts) AS lag_us
           FROM parsed_store WHERE sent_ts IS NOT NULL)
SELECT mail_id, ingest_ts, sent_ts, "from", CAST(trunc(lag_us / 1e6) AS BIGINT) AS lag_seconds
FROM l WHERE lag_us / 1e6 > 86400 OR lag_us / 1e6 < -300
