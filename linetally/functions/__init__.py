"""Column expressions shared by the operators."""

from linetally.functions.fields import (
    is_blank,
    java_split,
    parse_decimal,
    parse_long,
    strip_control,
    whitespace_fields,
)
from linetally.functions.text import base_name, tokens, TOKEN_PATTERN
from linetally.functions.logs import (
    REQUEST_PATTERN,
    ACCESS_LINE_PATTERN,
    client_of,
    request_method,
    request_url,
)

__all__ = [
    "is_blank",
    "java_split",
    "parse_decimal",
    "parse_long",
    "strip_control",
    "whitespace_fields",
    "base_name",
    "tokens",
    "TOKEN_PATTERN",
    "REQUEST_PATTERN",
    "ACCESS_LINE_PATTERN",
    "client_of",
    "request_method",
    "request_url",
]
