"""JSON-lines landing folders, line validation and quarantine.

Every landed line is validated JVM-side: after trimming white space it must
parse, strictly (double quotes only, no NaN, no raw control characters), as a
JSON object. Valid lines go to one JSON-lines folder per dataset; the rest go
to a quarantine table with a reason (``empty`` or ``malformed``), so no line
is lost silently.

Each line of a folder is one real JSON object, an envelope that keeps the
line's place in the feed:

    {"page_offset": 0, "line_no": 3, "record": {...the record...}}

The record is embedded as its original text, so its parsed value (field
names, strings, nulls, booleans, nested objects) is unchanged. A folder is
written as a versioned table folder; a dataset whose folder already holds a
complete version is skipped.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from civicspark import storage

# Strict JSON parsing options for validating landed lines.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "mode": "PERMISSIVE",
}
JSON_WHITESPACE = " \t\r\n"


def trimmed_record(c: Column | str = "record") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col, F.lit(JSON_WHITESPACE))


def line_problem(c: Column | str = "record") -> Column:
    """``empty``, ``malformed`` or NULL (the line is a JSON object)."""
    t = trimmed_record(c)
    # The parser ignores what follows a complete object. Inside another object
    # such text breaks the outer one or adds fields to it.
    outer = F.concat(F.lit('{"record":'), t, F.lit(',"end":1}'))
    parsed = F.from_json(outer, "map<string,string>", STRICT_JSON)
    is_object = F.coalesce(F.size(parsed) == 2, F.lit(False)) & t.startswith("{") & t.endswith("}")
    return (
        F.when(F.coalesce(t, F.lit("")) == "", F.lit("empty"))
        .when(~is_object, F.lit("malformed"))
    )


def quarantine(landing: DataFrame) -> DataFrame:
    """Landing lines that are not JSON objects, with the reason."""
    return landing.withColumn("reason", line_problem("record")).where(
        F.col("reason").isNotNull()
    ).select("dataset", "page_offset", "line_no", "reason", "record")


def valid_lines(landing: DataFrame) -> DataFrame:
    """Landing lines whose record is a JSON object."""
    return landing.where(line_problem("record").isNull())


def envelope(df: DataFrame) -> DataFrame:
    """One JSON-lines text column: the envelope of each valid record.

    JSON text outside strings may contain line breaks; inside strings raw
    breaks are invalid, so replacing them with spaces keeps the parsed value
    and puts each object on one line.
    """
    one_line = F.regexp_replace(trimmed_record("record"), "[\r\n]+", " ")
    return df.select(
        F.concat(
            F.lit('{"page_offset":'), F.col("page_offset").cast("string"),
            F.lit(',"line_no":'), F.col("line_no").cast("string"),
            F.lit(',"record":'), one_line, F.lit("}"),
        ).alias("value")
    )


def dataset_folder(root: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/{dataset}.jsonl"


def write_jsonl(landing: DataFrame, root: str, datasets: Iterable[str]) -> dict[str, str]:
    """Write a JSON-lines folder per dataset; skip datasets already complete.

    Returns dataset -> path of its complete folder version.
    """
    spark = landing.sparkSession
    valid = valid_lines(landing)
    out = {}
    for d in datasets:
        folder = dataset_folder(root, d)
        current = storage.current_version(spark, folder)
        if current is None:
            current = storage.next_version(spark, folder)
            envelope(valid.where(F.col("dataset") == F.lit(d))).write.mode("errorifexists").text(current)
        out[d] = current
    return out


# One envelope line as written by ``envelope``.
ENVELOPE_PATTERN = r'(?s)^\{"page_offset":(-?[0-9]+),"line_no":(-?[0-9]+),"record":(.*)\}$'


def read_jsonl_lines(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """``(dataset, page_offset, line_no, record)`` read back from a folder as
    text; ``record`` is the landed object's text exactly as written."""
    text = spark.read.text(path)

    def part(i: int) -> Column:
        return F.regexp_extract("value", ENVELOPE_PATTERN, i)

    return text.select(
        F.lit(dataset).alias("dataset"),
        part(1).cast("bigint").alias("page_offset"),
        part(2).cast("bigint").alias("line_no"),
        part(3).alias("record"),
    )


def read_records(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The landed records of a folder as columns.

    With ``schema`` (a DDL string or ``StructType`` of the record's fields),
    each column holds the field of that exact name; a JSON string gives its
    text, a number or boolean its JSON text, an absent field or null gives
    NULL. Fields that differ only in case have columns of their own, which ``columns_by_field``
    finds. Without ``schema``, fields and types are inferred from every line:
    the union of field names, nested objects as structures.
    """
    if schema is None:
        return spark.read.json(path).select("record.*")
    fields = schema if isinstance(schema, StructType) else spark.createDataFrame([], schema).schema
    stored = column_names(fields.names)
    own = StructType([f for f in fields if stored[f.name] == f.name])
    if len(own) == len(fields):
        return spark.read.schema(StructType([StructField("record", fields)])).json(path).select("record.*")
    record = spark.read.schema("record string").json(path).select(
        F.from_json("record", own).alias("own"), F.from_json("record", "map<string,string>").alias("all")
    )
    return record.select(*(
        F.col("own")[f.name].alias(f.name) if stored[f.name] == f.name
        else F.try_element_at("all", F.lit(f.name)).cast(f.dataType).alias(stored[f.name], metadata={FIELD: f.name})
        for f in fields
    ))


#: Metadata of a column that can't have the name of its field: that name.
FIELD = "field"


def column_names(fields: Iterable[str]) -> dict[str, str]:
    """A column name for each field; one that differs from an earlier one only in case gets underscores."""
    names: dict[str, str] = {}
    taken: set[str] = set()
    for field in fields:
        name = field
        while name.lower() in taken:
            name += "_"
        names[field] = name
        taken.add(name.lower())
    return names


def columns_by_field(table: DataFrame) -> dict[str, Column]:
    """The column of each record field in a table read by ``read_records``, also after it was stored."""
    return {f.metadata.get(FIELD, f.name): F.col("`" + f.name.replace("`", "``") + "`") for f in table.schema}


def field_names(spark: SparkSession, path: str) -> list[str]:
    """Every top-level field name in the records of a folder, sorted."""
    keys = spark.read.schema("record map<string,string>").json(path).select(F.explode(F.map_keys("record")).alias("name"))
    return sorted(r.name for r in keys.distinct().collect())
