"""Column expressions for normalizing titles and parsing single CSV lines and JSON payloads."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    substring,
    transform,
    translate,
    trim,
    try_variant_get,
    when,
    xxhash64,
)

from playtally.functions.columns import ColumnLike, as_column

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,"]*+)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def normalize_title(title: ColumnLike) -> Column:
    """Lowercase ASCII letters, collapse repeated spaces and trim; return null if the result is empty."""
    normalized = trim(
        regexp_replace(translate(title, ascii_uppercase, ascii_lowercase), " {2,}", " ")
    )
    return nullif(normalized, lit(""))


def parse_csv_fields(line: ColumnLike, num_fields: int) -> Column:
    """Parse a CSV line into unquoted fields; return null unless it has exactly `num_fields` well-formed fields.

    `from_csv` silently repairs stray and unclosed quotes, so it is unsuitable when malformed lines must be reported.
    """
    line = as_column(line)
    is_well_formed = line.rlike(r"\A" + ",".join([_CSV_FIELD] * num_fields) + r"\z")
    fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD + ","))
    return when(is_well_formed, transform(fields, _unquote))


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_json_object(text: ColumnLike, fields: Sequence[str]) -> Column:
    """Parse the named fields into a struct of variants; return null unless `text` is exactly one complete JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text is wrapped in
    an array followed by a sentinel element, and is accepted only if the sentinel parses intact as the second element.
    """
    sentinel = xxhash64(text)
    wrapped_json = concat(
        lit("["), text, lit(',{"_seal":'), sentinel.cast("string"), lit("}]")
    )
    fields_ddl = ", ".join(f"`{field}`: variant" for field in fields)
    parsed = from_json(
        wrapped_json,
        f"array<struct<{fields_ddl}, _seal: bigint>>",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(elements: Column) -> Column:
        return when(
            (size(elements) == 2) & (get(elements, 1)["_seal"] == sentinel),
            get(elements, 0),
        )

    # Bind the result to a lambda variable so the JSON is parsed once despite being referenced three times.
    return transform(array(parsed), unwrap_if_valid)[0]


def json_member(value: ColumnLike, name: str) -> Column:
    """Extract a field from a variant object; return null if the value is not an object or the field is missing."""
    return try_variant_get(value, f"$.{name}", "variant")


def json_string(value: ColumnLike) -> Column:
    """Cast a variant to string if it is a JSON string; otherwise return null."""
    return when(schema_of_variant(value) == "STRING", as_column(value).cast("string"))


def json_integer(value: ColumnLike, min_value: int, max_value: int) -> Column:
    """Cast a variant to bigint if it is a JSON integer within the inclusive bounds; otherwise return null."""
    number = as_column(value).try_cast("bigint")
    return when(
        (schema_of_variant(value) == "BIGINT") & number.between(min_value, max_value),
        number,
    )
