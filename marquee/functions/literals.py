"""Reading names out of Python-literal lists of records, as native expressions.

The catalogue stores lists such as ``[{'id': 18, 'name': 'Drama'}]`` as the
text a Python program printed: strings in single or double quotes, backslash
escapes such as ``\\xa0``, and ``None``/``True``/``False``. That is not JSON,
so the text is checked against the literal grammar with one regular
expression, the ``name`` values are pulled out with another, and each value is
decoded by the JSON reader after its Python escapes are rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grammar pieces of a Python list of dicts holding scalar values.
_SQ = r"'(?:[^'\\]|\\.)*+'"
_DQ = r'"(?:[^"\\]|\\.)*+"'
_STR = f"(?:{_SQ}|{_DQ})"
_NUM = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_ATOM = f"(?:{_STR}|{_NUM}|None|True|False)"
_KV = rf"{_STR}\s*+:\s*+{_ATOM}"
_DICT = rf"\{{\s*+(?:{_KV}(?:\s*+,\s*+{_KV})*+\s*+,?)?\s*+\}}"
LIST_OF_RECORDS = rf"(?s)^\s*+\[\s*+(?:{_DICT}(?:\s*+,\s*+{_DICT})*+\s*+,?)?\s*+\]\s*+$"

# Every string token, or a ``name`` key with its value; the value is group 1.
_NAME_OR_STRING = rf"(?s)(?:'name'|\"name\")\s*+:\s*+({_SQ}|{_DQ}|None)|{_SQ}|{_DQ}"

# Eight digits of a character's code; anything else after \U makes the literal invalid.
_CODE_POINT = "00(?:0[0-9a-fA-F]|10)[0-9a-fA-F]{4}"
_BAD_ESCAPE = rf"(?<!\\)(?:\\\\)*+\\U(?!{_CODE_POINT})"

# JSON reader options that accept what remains of Python escapes.
_JSON_OPTIONS = {
    "allowBackslashEscapingAnyCharacter": "true",
    "allowUnquotedControlChars": "true",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_list_literal(c: Column | str) -> Column:
    """True when the text is a Python list of records with scalar values."""
    return _col(c).rlike(LIST_OF_RECORDS) & ~_col(c).rlike(_BAD_ESCAPE)


def decode_python_string(quoted: Column) -> Column:
    """Decode one quoted Python string token (quotes included) into its value."""
    body = F.substring(quoted, F.lit(2), F.length(quoted) - 2)
    # A double quote inside a single-quoted string is unescaped in Python but
    # must be escaped in JSON; an even run of backslashes before it is kept.
    body = F.regexp_replace(body, r'(?<!\\)((?:\\\\)*+)"', r'$1\\"')
    # \xNN has no JSON form; \u00NN means the same character.
    body = F.regexp_replace(body, r"(?<!\\)((?:\\\\)*+)\\x([0-9a-fA-F]{2})", r"$1\\u00$2")
    # Nor has \UNNNNNNNN: \uNNNN means the same if it is short enough, else the character itself is put in.
    body = F.regexp_replace(body, r"(?<!\\)((?:\\\\)*+)\\U0000([0-9a-fA-F]{4})", r"$1\\u$2")
    codes = F.array_distinct(F.regexp_extract_all(body, F.lit(rf"(?<!\\)(?:\\\\)*+\\U({_CODE_POINT})"), F.lit(1)))
    body = F.aggregate(codes, body, lambda text, code: F.replace(text, F.concat(F.lit("\\U"), code), F.decode(F.unhex(code), "UTF-32")))
    decoded = F.from_json(F.concat(F.lit('["'), body, F.lit('"]')), "array<string>", _JSON_OPTIONS)
    return F.element_at(decoded, 1)


def literal_names(c: Column | str) -> Column:
    """The ``name`` values of a Python-literal list of records, in order with repeats.

    Null when the text is null or not such a list; ``[]`` gives an empty
    array; a ``None`` name gives a null element.
    """
    c = _col(c)
    tokens = F.regexp_extract_all(c, F.lit(_NAME_OR_STRING), 1)
    values = F.filter(tokens, lambda t: t != F.lit(""))
    names = F.transform(
        values, lambda v: F.when(v == F.lit("None"), F.lit(None).cast("string")).otherwise(decode_python_string(v))
    )
    return F.when(is_list_literal(c), names)


def record_name(c: Column | str) -> Column:
    """The ``name`` of a Python-literal record, if it is text; null for anything else."""
    text = F.trim(_col(c))
    as_list = F.when(F.startswith(text, F.lit("{")) & F.endswith(text, F.lit("}")), F.concat(F.lit("["), text, F.lit("]")))
    return F.when(record_count(as_list) == 1, F.try_element_at(literal_names(as_list), F.lit(-1)))


def record_count(c: Column | str) -> Column:
    """Number of records of a valid list literal, else null."""
    c = _col(c)
    # Braces inside strings must not count: strip every string token first.
    stripped = F.regexp_replace(c, f"(?s){_SQ}|{_DQ}", "")
    return F.when(is_list_literal(c), F.size(F.regexp_extract_all(stripped, F.lit(r"\{"), 0)))
