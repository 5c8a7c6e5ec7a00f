SELECT mail_id, ingest_ts, "to", "from", message, time_sent, summary, polarity, subjectivity,
       corrupt_record
FROM parsed_store
