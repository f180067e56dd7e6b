"""JSON encoding and decoding of subscriber row snapshots for the job queue."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payload keys in serialisation order, and the subset encoded as 0/1 flags.
PAYLOAD_KEYS = ("id", "username", "validts", "confirmed", "checked", "valid", "email")
FLAG_KEYS = ("confirmed", "checked", "valid")
_REQUIRED_KEYS = ("id", "username", "checked", "valid", "email")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "problem",
}
_JOB_ARRAY_SCHEMA = """array<struct<
    id bigint, username string, validts bigint,
    confirmed bigint, checked bigint, valid bigint, email string>>"""
_MAYBE_NON_STRING_PATTERN = (
    r"\A(?:[\[{]|(?:true|false|-?\d[\d.eE+-]*|\"?-?Infinity\"?)\z)"
)


def encode_payload() -> Column:
    """Serialise the row's subscriber columns as single-line JSON, with flags as 0 or 1."""
    fields = [
        F.col(k).cast("int").alias(k) if k in FLAG_KEYS else k for k in PAYLOAD_KEYS
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def decode_payload(payload: Column) -> Column:
    """Parse a payload into a struct of the seven subscriber columns, or null if it is invalid.

    A valid payload is a single JSON object with an integer id, a string username and email, and
    checked and valid each the integer 0 or 1. An unparseable validts or confirmed becomes null.
    """
    # The JSON parser ignores anything after the first value. Wrap the payload in an array with a
    # sentinel, which is the second element only if the payload is exactly one value.
    sentinel = F.xxhash64(payload)
    wrapped = F.concat(
        F.lit("["), payload, F.lit(',{"id":'), sentinel.cast("string"), F.lit("}]")
    )

    def to_validated_struct(parsed: Column) -> Column:
        job = F.get(parsed, 0)
        values = {
            k: _parse_flag(job[k]) if k in FLAG_KEYS else job[k] for k in PAYLOAD_KEYS
        }
        is_complete = F.get(parsed, 1)["id"] == sentinel
        for key in _REQUIRED_KEYS:
            is_complete &= values[key].isNotNull()
        # The parser coerces any JSON value in a string field to text, and returns null for both
        # type mismatches and syntax errors. Reparse only the rows where either may have happened.
        is_unambiguous = (
            job["validts"].isNotNull()
            & job["confirmed"].isNotNull()
            & ~job["username"].rlike(_MAYBE_NON_STRING_PATTERN)
            & ~job["email"].rlike(_MAYBE_NON_STRING_PATTERN)
        )
        is_valid = is_complete & (is_unambiguous | _is_json_with_string_names(payload))
        return F.when(
            is_valid, F.struct(*(value.alias(key) for key, value in values.items()))
        )

    return _evaluate_once(
        F.from_json(wrapped, _JOB_ARRAY_SCHEMA, _STRICT_JSON_OPTIONS),
        to_validated_struct,
    )


def _is_json_with_string_names(payload: Column) -> Column:
    return _evaluate_once(
        F.from_json(
            payload,
            "username variant, email variant, problem string",
            _STRICT_JSON_OPTIONS,
        ),
        lambda parsed: parsed["problem"].isNull()
        & (F.schema_of_variant(parsed["username"]) == "STRING")
        & (F.schema_of_variant(parsed["email"]) == "STRING"),
    )


def _parse_flag(value: Column) -> Column:
    return F.when(value.isin(0, 1), value == 1)


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``expr``, evaluating ``expr`` once per row however often it is used."""
    return F.transform(F.array(expr), func)[0]
