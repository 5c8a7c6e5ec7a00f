WITH first AS (
    SELECT * FROM parsed_store
    QUALIFY row_number() OVER (PARTITION BY mail_id ORDER BY ingest_ts, document) = 1),
mails AS (SELECT mail_id, regexp_extract_all(lower(message), '\p{L}+|\p{N}+') AS terms
          FROM first WHERE message IS NOT NULL),
totals AS (SELECT count(*) AS all_mails, avg(len(terms)) AS mean_length FROM mails),
asked AS (SELECT query, unnest(string_split(query, ' ')) AS term
          FROM (VALUES ('fattura consegna'), ('printer problem'), ('contratto fornitore prezzo')) q(query)),
postings AS (SELECT mail_id, term, count(*) AS f, any_value(l) AS l
             FROM (SELECT mail_id, len(terms) AS l, unnest(terms) AS term FROM mails) GROUP BY mail_id, term),
held AS (SELECT term, count(*) AS n FROM postings GROUP BY term),
scores AS (
    SELECT query, mail_id,
           round(sum(ln(1 + (all_mails - n + 0.5) / (n + 0.5)) * 2.2 * f
                     / (f + 1.2 * (0.25 + 0.75 * l / mean_length))), 6) AS score
    FROM postings JOIN held USING (term) JOIN asked USING (term), totals GROUP BY query, mail_id)
SELECT query, row_number() OVER (PARTITION BY query ORDER BY score DESC, mail_id) AS position, mail_id, score
FROM scores QUALIFY position <= 10
