SELECT DISTINCT time_sent, sent_ts,
       CASE WHEN sent_ts IS NOT NULL THEN try_strptime(
         regexp_extract(time_sent, '(\d{1,2} [A-Za-z]{3} \d{4}) (\d{1,2}:\d{1,2}:\d{1,2}) ([+-]\d{4})', 1)
         || ' ' ||
         regexp_extract(time_sent, '(\d{1,2} [A-Za-z]{3} \d{4}) (\d{1,2}:\d{1,2}:\d{1,2}) ([+-]\d{4})', 3),
         '%d %b %Y %z') END AS sent_day
FROM parsed_store WHERE time_sent IS NOT NULL
