SELECT mail_id, ingest_ts, "to", "from", summary, polarity FROM parsed_store WHERE polarity <= -0.5
