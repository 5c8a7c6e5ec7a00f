WITH stops AS (SELECT list(lower(trim(word))) AS words FROM stop_words),
tokens AS (
    SELECT "from", ingest_ts,
           list_filter(regexp_extract_all(lower(message), '\p{L}+'),
                       lambda x: length(x) > 1 AND NOT list_contains(words, x)) AS body,
           list_filter(regexp_extract_all(lower(coalesce(summary, '')), '\p{L}+'),
                       lambda x: length(x) > 1 AND NOT list_contains(words, x)) AS brief
    FROM parsed_store, stops WHERE message IS NOT NULL)
SELECT "from", CAST(date_trunc('month', ingest_ts) AS DATE) AS month, count(*) AS mails,
       avg(len(list_filter(body, lambda x: list_contains(brief, x))) / len(body)) AS coverage_mean
FROM tokens WHERE len(body) > 0 GROUP BY "from", CAST(date_trunc('month', ingest_ts) AS DATE)
