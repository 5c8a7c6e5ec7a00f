"""mbox archives: one row per message.

An mbox file is a sequence of messages, each starting with an envelope line
``From <sender> <date>``; body lines that would start with ``From `` are
quoted with one more ``>``. The reader:

* splits every file on ``\\nFrom `` with the text source, so one large file is
  read by many tasks (Hadoop's line reader resolves records that straddle a
  split boundary);
* keeps bytes intact: text rows are cast to binary and edited as ISO-8859-1
  text, which maps every byte to one character and back, so non-UTF-8 bytes
  survive;
* drops the envelope line, removes one ``>`` from lines matching
  ``^>+From ``, and drops the final empty line;
* numbers the messages of each file (``seq``, from 0) without gathering a
  file into one task: each split's rows are counted, the counts are summed
  per file in split order (one row per split), and every row adds its split's
  offset to its position inside the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SEPARATOR = "\nFrom "
_LATIN1 = "ISO-8859-1"


def read_mbox(spark: SparkSession, folder: str) -> DataFrame:
    """file, seq, raw for every message of every file in ``folder``."""
    rows = (spark.read.option("lineSep", SEPARATOR).text(folder)
            .select(F.col("_metadata.file_name").alias("file"),
                    F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("row_id"),
                    F.decode(F.col("value").cast("binary"), _LATIN1).alias("text")))
    body = F.regexp_replace(F.col("text"), r"^(From )?[^\n]*\n?", "")
    body = F.regexp_replace(body, r"(?m)^>(>*From )", "$1")
    body = F.regexp_replace(body, r"\n$", "")
    rows = rows.where(F.col("text") != "").withColumn("raw", F.encode(body, _LATIN1))
    splits = rows.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"),
                                                F.min("row_id").alias("first_id"))
    by_file = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("offset", F.coalesce(F.sum("n").over(by_file), F.lit(0)))
    return (rows.join(offsets.select("file", "block", "first_id", "offset"), ["file", "block"])
            .select("file", (F.col("offset") + F.col("row_id") - F.col("first_id")).alias("seq"),
                    "raw"))
