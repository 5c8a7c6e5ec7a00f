SELECT date_trunc('hour', timezone('UTC', ingest_ts)) AS window_start, count(*) AS mails,
       count(*) FILTER (WHERE polarity < 0) AS negative, avg(polarity) AS polarity_mean
FROM parsed_store GROUP BY 1
