"""End-to-end jobs: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the tables it needs from ``tables_dir`` (``<name>.parquet``),
runs one analysis and returns its result. Jobs that also write tables (the
store, topics, quarantine tables, stream sinks) write under
``mailsift.session.job_dir``, inside the cluster's shared checkpoint folder.
"""
