"""Typing and validation of message payloads.

Payload values are text.  Each typed value is null when its text does not
satisfy the field's rule, so "some typed value is null" is the bad-value
test; the reject reason is the first rule a payload breaks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payvault.functions.temporal import parse_whole_seconds
from payvault.model import (
    BAD_VALUE,
    KEY_MISMATCH,
    MAX_COUNTRY_STAGING,
    NULL_VALUE,
    RATE_TYPE,
    TOO_LONG,
)

# 8-4-4-4-12 hexadecimal digits, any case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
# An optional minus sign, then digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# One to three digits.
CODE_PATTERN = r"^[0-9]{1,3}\z"
# Plain decimal: optional minus, up to 10 integer digits, optional point and up to 8 fraction digits.
RATE_PATTERN = r"^-?[0-9]{1,10}(\.[0-9]{1,8})?\z"

PAYLOAD_MAP = "map<string,string>"

JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
# A JSON number standing as a value of the outermost object, after everything between it and the previous one
# (strings whole).  The chain ends at the first nested object or array, whose text stays as it is.
_PLAIN = r'[^"{\[0-9-]*+'
NUMBER_VALUE = rf"((?:^\s*+\{{|\G(?!^)){_PLAIN}(?:{JSON_STRING}{_PLAIN})*+)({JSON_NUMBER})(?=\s*+[,}}])"


def payload_map(text) -> Column:
    """Parse JSON object text into a string map; null unless the text is a JSON object.

    Repeated keys are kept, so the key-set check below catches them.  Numbers keep
    their literal text (``1e1`` is not ``10.0``), so they are quoted before parsing.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.from_json(F.regexp_replace(c, NUMBER_VALUE, '$1"$2"'), PAYLOAD_MAP)


def as_long(s: Column) -> Column:
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("long"))


def as_uuid(s: Column) -> Column:
    return F.when(s.rlike(UUID_PATTERN), F.lower(s))


def as_code(s: Column) -> Column:
    return F.when(s.rlike(CODE_PATTERN), F.lpad(s, 3, "0"))


def as_rate(s: Column) -> Column:
    return F.when(s.rlike(RATE_PATTERN), s.try_cast(RATE_TYPE))


def keys_are(m: Column, fields: tuple[str, ...]) -> Column:
    """The map's keys are exactly ``fields``: none missing, extra or repeated."""
    expected = F.array(*[F.lit(f) for f in sorted(fields)])
    return F.array_sort(F.map_keys(m)) == expected


def has_null_value(m: Column) -> Column:
    return F.exists(F.map_values(m), lambda v: v.isNull())


def transaction_values(m: Column) -> dict[str, Column]:
    """Typed transaction columns from a payload map (null where a rule fails)."""
    v = m.getItem
    return {
        "operation_id": as_uuid(v("operation_id")),
        "account_number_from": as_long(v("account_number_from")),
        "account_number_to": as_long(v("account_number_to")),
        "currency_code": as_code(v("currency_code")),
        "country": v("country"),
        "status": v("status"),
        "transaction_type": v("transaction_type"),
        "amount": as_long(v("amount")),
        "transaction_dt": parse_whole_seconds(v("transaction_dt")),
    }


def currency_values(m: Column) -> dict[str, Column]:
    """Typed rate columns from a payload map (null where a rule fails)."""
    v = m.getItem
    return {
        "currency_code": as_code(v("currency_code")),
        "currency_code_with": as_code(v("currency_code_with")),
        "currency_with_div": as_rate(v("currency_with_div")),
        "date_update": parse_whole_seconds(v("date_update")),
    }


def checked_columns(m: Column, fields: tuple[str, ...], values) -> list[Column]:
    """Typed values of a payload map plus the facts its reject reason needs.

    Select these from a column holding the parsed map, then derive the
    reason from them with :func:`reason_of`, so each rule runs once per row.
    """
    typed = values(m)
    return [
        *[c.alias(n) for n, c in typed.items()],
        (m.isNull() | ~keys_are(m, fields)).alias("_key_mismatch"),
        has_null_value(m).alias("_null_value"),
    ]


def reason_of(typed_names: list[str], country: str | None) -> Column:
    """The first failing rule, from columns projected by :func:`checked_columns`."""
    any_bad = F.lit(False)
    for n in typed_names:
        any_bad = any_bad | F.col(n).isNull()
    reason = F.when(F.col("_key_mismatch"), F.lit(KEY_MISMATCH)).when(F.col("_null_value"), F.lit(NULL_VALUE))
    reason = reason.when(any_bad, F.lit(BAD_VALUE))
    if country is not None:
        reason = reason.when(F.length(F.col(country)) > MAX_COUNTRY_STAGING, F.lit(TOO_LONG))
    return reason
