"""JSON records of the mails topic and of the document store.

The mails topic carries four string fields (``to``, ``from``, ``message``,
``time_sent``). The summary topic and the store carry seven: those four plus
``summary`` and the two scores. Parsing is one ``from_json`` against a fixed
schema, so it is codegen'd, row-local and identical for batch and streams:

* a non-string JSON value in a string field becomes its compact JSON text
  (``["a","b"]`` stays that text, ``7`` becomes ``'7'``);
* unknown keys such as ``@timestamp`` are ignored, missing keys give null;
* a value that is not one JSON object gives all-null fields and is kept whole
  in ``corrupt_record``, ready for a quarantine table.

Scores are read as doubles from the number text, so ``0.1`` reads as 0.1 and
not as a widened 32-bit float.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAIL_FIELDS = ["to", "from", "message", "time_sent"]
SUMMARY_FIELDS = MAIL_FIELDS + ["summary", "polarity", "subjectivity"]
CORRUPT = "corrupt_record"
SIZE = "size of the record"

MAIL_RECORD_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in MAIL_FIELDS])

SUMMARY_RECORD_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in MAIL_FIELDS + ["summary"]]
    + [T.StructField("polarity", T.DoubleType()), T.StructField("subjectivity", T.DoubleType())])

# The seven-field record as published to the summary topic: scores narrowed
# to 32-bit floats, as the enrichment job emits them.
SUMMARY_TOPIC_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in MAIL_FIELDS + ["summary"]]
    + [T.StructField("polarity", T.FloatType()), T.StructField("subjectivity", T.FloatType())])


def json_object_fields(text: Column, schema: T.StructType) -> list[Column]:
    """One column per field of ``schema`` plus ``corrupt_record``.

    When the text is not one JSON object every field is null and
    ``corrupt_record`` holds the text; otherwise ``corrupt_record`` is null.
    The columns go into a single projection: whole-stage codegen evaluates
    the shared ``from_json`` once per row, and a single projection above a
    newest-n cut is planned as one top-k that parses only the surviving
    rows."""
    # The text is read as the first of two elements of an array; the second tells its length. Whatever
    # stands before or after the object then spoils the array, ends it early or adds elements to it.
    # Fields are read as text, so that one unreadable score leaves the others alone.
    as_text = T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in [*schema.names, SIZE]]))
    size = F.octet_length(text).cast("string")
    found = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{SIZE}":'), size, F.lit("}]")), as_text,
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    record = F.when((F.size(found) == 2) & (F.get(found, F.lit(1))[SIZE] == size), F.get(found, F.lit(0)))
    fields = [(record[f.name] if f.dataType == T.StringType() else record[f.name].try_cast(f.dataType)).alias(f.name)
              for f in schema.fields]
    return fields + [F.when(record.isNull(), text).alias(CORRUPT)]


def parse_json_object(text: Column, schema: T.StructType) -> Column:
    """The same fields as :func:`json_object_fields`, as one struct."""
    return F.struct(*json_object_fields(text, schema))


def parse_mail_records(df: DataFrame, value_col: str = "value",
                       keep: list[str] | None = None) -> DataFrame:
    """Mails-topic records -> ``keep`` columns + the four fields + corrupt_record."""
    keep = keep if keep is not None else [c for c in df.columns if c != value_col]
    return df.select(*keep, *json_object_fields(F.col(value_col), MAIL_RECORD_SCHEMA))


def parse_summary_docs(docs: DataFrame, keep: list[str] | None = None,
                       derived: dict | None = None) -> DataFrame:
    """Stored documents -> typed columns, keeping mail_id and ingest_ts for ordering.

    ``derived`` maps extra column names to functions of the parsed field
    columns (a dict name -> Column); they are computed in the same projection."""
    keep = keep if keep is not None else ["mail_id", "ingest_ts"]
    fields = json_object_fields(F.col("message"), SUMMARY_RECORD_SCHEMA)
    by_name = {SUMMARY_RECORD_SCHEMA.fields[i].name: c for i, c in enumerate(fields[:-1])}
    extra = [fn(by_name).alias(name) for name, fn in (derived or {}).items()]
    return docs.select(*keep, *fields, *extra)


def summary_to_json(df: DataFrame) -> Column:
    """The seven-field record as JSON text, nulls written as null."""
    return F.to_json(F.struct(*[F.col(n) for n in SUMMARY_FIELDS]), {"ignoreNullFields": "false"})


def mail_to_json(df: DataFrame) -> Column:
    """The four-field mails record as JSON text, nulls written as null."""
    return F.to_json(F.struct(*[F.col(n) for n in MAIL_FIELDS]), {"ignoreNullFields": "false"})
