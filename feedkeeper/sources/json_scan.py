"""Reading raw JSON deliveries with a contract's explicit schema.

The scan is permissive: keys outside the contract are ignored, a value that
does not fit its field's type is null while the other fields keep theirs, a
top-level array yields one row per element, a blank line yields nothing and
any other unparsable line yields one all-null row (which the quality rules
then quarantine). Timestamps must be ISO 8601 with ``Z`` or an offset; other
text is null. Decimals round half up to the declared scale.

Strict detection of malformed lines is separate (``malformed_lines``) and
reports only the location and length of a bad line, never its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeeper.contracts import FeedContract

# Accepted timestamp text: ISO 8601 date and time, 1 to 9 fraction digits, Z or an offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"
JSON_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT, "mode": "PERMISSIVE"}
# The same shapes as patterns on the raw text: a JSON number or any other
# text in a timestamp or date field is null, not an epoch offset.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def _trimmed(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def _is_one_value(text: Column) -> Column:
    """True when the whole text is one strict JSON value other than null.

    As the only element of an array it must give one element, and as the value
    of a key it must end where the object does.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", strict)
    value = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string", strict)
    return F.coalesce((F.size(element) == 1) & value["v"].isNotNull(), F.lit(False))


def parse_payload(payload: Column, schema: T.StructType) -> Column:
    """An ``array<struct>`` of the rows one payload holds, null for a blank payload."""
    text = _trimmed(payload)
    whole = _is_one_value(text)
    as_array = F.from_json(payload, T.ArrayType(schema), JSON_OPTIONS)
    as_object = F.from_json(payload, schema, JSON_OPTIONS)
    all_null = F.from_json(F.lit("{}"), schema, JSON_OPTIONS)
    return (
        F.when(text == "", F.lit(None))
        .when(whole & text.startswith("[") & as_array.isNotNull(), as_array)
        .when(~whole | text.startswith("["), F.array(all_null))
        .otherwise(F.array(as_object))
    )


def _probe_type(data_type: str):
    """How a field's raw token is re-read to check its JSON kind, if it needs it.

    Spark's reader accepts a quoted number for a decimal and a number for a
    timestamp or date; re-reading a decimal as a double (null for any string)
    and a timestamp or date as text tells those cases apart.
    """
    if data_type == "decimal(18,2)":
        return T.DoubleType()
    if data_type in ("timestamp", "date"):
        return T.StringType()
    return None


def _checked(field, value: Column, probe: Column) -> Column:
    if field.data_type == "decimal(18,2)":
        return F.when(probe.isNotNull(), value)
    if field.data_type == "timestamp":
        return F.when(probe.rlike(TIMESTAMP_TEXT), value)
    if field.data_type == "date":
        return F.when(probe.rlike(DATE_TEXT), value)
    return value


def parse_lines(
    lines: DataFrame,
    contract: FeedContract,
    payload_col: str = "payload",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Parse a column of JSON lines into typed rows of the contract's fields.

    ``keep`` columns of the line (record id, landing date) are carried onto every
    row the line yields.
    """
    schema = contract.read_schema()
    payload = F.col(payload_col)
    values = parse_payload(payload, schema)
    probed = [(f, t) for f in contract.fields if (t := _probe_type(f.data_type)) is not None]
    if probed:
        probes = parse_payload(payload, T.StructType([T.StructField(f.name, t) for f, t in probed]))
        values = F.zip_with(values, probes, lambda v, p: F.struct(v.alias("v"), p.alias("p")))
    rows = lines.select(*[F.col(k) for k in keep], F.explode(values).alias("_row"))
    checked = {f.name for f, _ in probed}
    cols = []
    for f in contract.fields:
        if not probed:
            cols.append(F.col("_row." + f.name).alias(f.name))
        elif f.name in checked:
            cols.append(_checked(f, F.col("_row.v." + f.name), F.col("_row.p." + f.name)).alias(f.name))
        else:
            cols.append(F.col("_row.v." + f.name).alias(f.name))
    return rows.select(*cols, *[F.col(k) for k in keep])


def read_json_files(spark: SparkSession, path: str, contract: FeedContract) -> DataFrame:
    """Read JSON-lines files with the contract's schema; the schema is never inferred.

    Files are read as text lines and parsed like landed lines, so the file and
    table paths apply exactly the same rules.
    """
    return parse_lines(spark.read.text(path), contract, payload_col="value")


def is_wellformed(payload: Column) -> Column:
    """True when the text is strict JSON whose top level is an object or an array of objects.

    Single quotes, trailing commas, NaN and text after the value are not
    allowed; an object may repeat a key.
    """
    text = _trimmed(payload)
    elements = F.from_json(text, "array<map<string,string>>")
    objects = text.startswith("[") & F.forall(elements, lambda e: e.isNotNull())
    return _is_one_value(text) & (text.startswith("{") | F.coalesce(objects, F.lit(False)))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Non-blank landing lines that are not well-formed JSON, without their text."""
    text = _trimmed(F.col("payload"))
    return lines.filter((text != "") & ~is_wellformed(F.col("payload"))).select(
        "record_id",
        "dataset",
        "source_file",
        "line_no",
        "bronze_date",
        F.char_length("payload").cast("int").alias("payload_chars"),
    )


def top_level_event_id(payload: Column) -> Column:
    """The string value of key ``event_id`` when the payload is one JSON object holding it."""
    text = _trimmed(payload)
    parsed = F.try_parse_json(text)
    is_object = F.schema_of_variant(parsed).startswith("OBJECT<") & _is_one_value(text)
    value = F.try_variant_get(parsed, "$.event_id", "string")
    is_string = F.schema_of_variant(F.try_variant_get(parsed, "$.event_id", "variant")) == "STRING"
    return F.when(is_object & is_string, value)
