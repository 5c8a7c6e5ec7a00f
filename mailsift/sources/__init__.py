"""Sources and sinks: tables, mbox archives, MIME decoding, topics and the store."""
