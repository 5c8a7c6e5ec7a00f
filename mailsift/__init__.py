"""mailsift: e-mail analytics on Spark.

Turns raw mail into tables, cleans message bodies, gives each mail an
extractive TextRank summary and lexicon polarity / subjectivity scores, and
reports sentiment by sender, over time and as a filterable feed. Every step
is a DataFrame -> DataFrame function, so the same code serves mail archives
(batch) and mail streams (Structured Streaming).

Layout:
  sources/    tables, mbox archives, MIME decoding, topics, the document store
  functions/  column-level transforms: JSON records, dates, cleaning, text,
              sentiment, TextRank, truncation, addresses
  operators/  reusable relational operators: dashboard panels, store reports,
              approximate statistics, labels and classifiers, key phrases
  plans/      end-to-end jobs of the form job(spark, tables_dir) -> DataFrame
  streaming/  continuous jobs built on Structured Streaming
"""

__version__ = "0.1.0"
