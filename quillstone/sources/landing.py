"""Landing zone: raw JSON sales records, one object per line.

The nine business fields are read against a fixed schema, never inferred, so a new or
renamed field in the files cannot change the bronze table by accident. Malformed lines do
not fail the job. A line that is not exactly one JSON object gives NULL fields; a field
whose JSON value has another type is NULL while the others keep their values. In both
cases ``_corrupt_record`` holds the line's text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstone.functions.json_text import kind, with_json

CORRUPT = "_corrupt_record"

# The nine business fields of a landed sales record, in file order.
SALES_FIELDS = [
    ("transaction_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("product_id", T.StringType()),
    ("quantity", T.IntegerType()),
    ("unit_price", T.DoubleType()),
    ("transaction_date", T.TimestampType()),
    ("store_id", T.StringType()),
    ("payment_method", T.StringType()),
    ("discount_amount", T.DoubleType()),
]
SALES_SCHEMA = T.StructType([T.StructField(n, t) for n, t in SALES_FIELDS])
# JSON types that each column type accepts; timestamps must also begin with a full date.
ACCEPTED = {T.StringType(): ["STRING"], T.IntegerType(): ["INTEGER"],
            T.DoubleType(): ["INTEGER", "NUMBER"], T.TimestampType(): ["STRING"]}
ISO_DATE = r"^\d{4}-\d{2}-\d{2}"

LINEAGE_COLUMNS = ["_ingestion_timestamp", "_source_file", "_batch_id"]
BRONZE_COLUMNS = [n for n, _ in SALES_FIELDS] + [CORRUPT] + LINEAGE_COLUMNS


def _field(name: str, type_: T.DataType) -> Column:
    """One field of ``_record``, NULL where its JSON value has another type."""
    path = f"$.{name}"
    if isinstance(type_, T.TimestampType):
        text = F.try_variant_get("_record", path, "string")
        value = F.when(text.rlike(ISO_DATE), text.try_cast(type_))
    else:
        value = F.try_variant_get("_record", path, type_.simpleString())
    return F.when(F.col(f"_kind.{name}").isin(ACCEPTED[type_]), value).alias(name)


def _judged(lines: DataFrame, line_col: str) -> DataFrame:
    """The lines with their text ``_line``, its object ``_record`` (NULL if it is not one), the
    typed fields, and ``_wrong``: the names of fields whose value has another type."""
    keep = [c for c in lines.columns if c != line_col]
    names = [n for n, _ in SALES_FIELDS]
    records = with_json(lines.select(*keep, F.coalesce(line_col, F.lit("")).alias("_line")),
                        "_line", "_record", single_quotes=True)
    kinds = F.struct(*[kind(F.col("_record"), f"$.{n}").alias(n) for n in names])
    typed = records.withColumn("_kind", kinds).select("*", *[_field(n, t) for n, t in SALES_FIELDS])
    wrong = F.array_compact(F.array(*[F.when(F.col(f"_kind.{n}").isNotNull() & F.col(n).isNull(), n) for n in names]))
    return typed.withColumn("_wrong", wrong)


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse a DataFrame of JSON text lines into the landing columns, row for row.

    Other columns of ``lines`` are kept, so a line stays paired with its file. Single quotes
    are allowed. A NULL line counts as an empty one, which is malformed."""
    keep = [c for c in lines.columns if c != line_col]
    malformed = F.col("_record").isNull() | (F.size("_wrong") > 0)
    return _judged(lines, line_col).select(*keep, *[n for n, _ in SALES_FIELDS],
                                           F.when(malformed, F.col("_line")).alias(CORRUPT))


def rejected_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines that give no usable sale, with reason and bad_fields.

    'not_an_object': the line is not one JSON object. 'wrong_type': fields hold values of
    another type; bad_fields names them. 'missing_id': there is no transaction id."""
    reason = (F.when(F.col("_record").isNull(), "not_an_object").when(F.size("_wrong") > 0, "wrong_type")
              .when(F.col("transaction_id").isNull(), "missing_id"))
    judged = _judged(lines.withColumn("_text", F.col(line_col)), "_text").withColumns(
        {"reason": reason, "_row": F.monotonically_increasing_id()})
    # The row number keeps Spark from moving the filter below the parser, which would then run
    # once for every mention of a field.
    return judged.filter(F.col("reason").isNotNull() & (F.col("_row") >= 0)).select(
        *lines.columns, "reason", F.when(F.col("reason") == "wrong_type", F.col("_wrong")).alias("bad_fields"))


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the JSON-lines files below ``path``; ``_source_file`` names its file."""
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    return parse_lines(lines.select("value", F.col("_metadata.file_path").alias("_source_file")), "value")


def relative_source(path_col: str, landing_dir: str) -> Column:
    """The file's path below the landing folder, with a leading '/'.

    Spark reports paths in percent-encoded form; the name is given as it stands on disk."""
    root = landing_dir.rstrip("/").split(":", 1)[-1].lstrip("/")
    decoded = F.try_url_decode(F.replace(F.col(path_col), F.lit("+"), F.lit("%2B")))
    bare = F.regexp_replace(F.coalesce(decoded, F.col(path_col)), "^(?:[a-z]+:)?/*", "")
    return F.when(F.startswith(bare, F.lit(root)), F.substr(bare, F.lit(len(root) + 1))).otherwise(F.col(path_col))


def with_lineage(df: DataFrame, batch_id: str, as_of: dt.datetime | Column,
                 source_col: str = "_source_file") -> DataFrame:
    """Stamp the bronze lineage columns: ingestion time, source file and batch id.

    ``as_of`` is passed in rather than read from the clock, so a re-run of a batch
    reproduces the same rows."""
    ts = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    out = df.withColumn("_ingestion_timestamp", ts)
    if source_col != "_source_file":
        out = out.withColumn("_source_file", F.col(source_col))
    out = out.withColumn("_batch_id", F.lit(batch_id))
    return out.select(*BRONZE_COLUMNS)


def ingest_lines(lines: DataFrame, batch_id: str, as_of: dt.datetime,
                 file_col: str = "file_path", line_col: str = "line") -> DataFrame:
    """Bronze rows for a batch given as (file, line) rows: one row per line."""
    parsed = parse_lines(lines.select(file_col, line_col), line_col)
    return with_lineage(parsed, batch_id, as_of, source_col=file_col)
