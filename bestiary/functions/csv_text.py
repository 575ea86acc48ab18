"""Parse CSV text in a column using Spark SQL expressions that run inside the JVM.

Commas separate fields; LF, CRLF or CR ends a record. A quote opens a quoted field only at the
start of a field, and quotes within it are escaped by doubling. Text after the closing quote is
appended to the field, and an unclosed quote extends to the end of the input. An empty field is null
unless it is quoted. A blank line is a record with no fields.

Regexes are used because Spark's ``from_csv`` expects one record with a known field count and treats
stray quotes differently. All their quantifiers are possessive, so matching takes linear time and
does not grow the stack.
"""

QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{QUOTED_TEXT})?+[^,\r\n]*+'
RECORD_TEXT = rf"{_FIELD}(?:,{_FIELD})*+"
# Matches the same text as ``RECORD_TEXT``, scanning from quote to quote instead of field by field.
_QUOTE = rf'(?:(?<=[^,\r\n])"|"{QUOTED_TEXT}"?+)'
_RECORD = rf'(?!\z)([^"\r\n]*+(?:{_QUOTE}[^"\r\n]*+)*+)(?:\r\n?|\n|\z)'
_UNQUOTED_RECORD = r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)"
_OPEN_RECORD = rf'\A(?:{_FIELD},)*+"{QUOTED_TEXT}\z'
_DIGIT_RECORD = r'\A[0-9,]*+(?:(?<![^,])"[0-9]++"(?![^,])[0-9,]*+)*+\z'
_QUOTED_FIELD_PARTS = rf'(?s)\A"({QUOTED_TEXT})"?(.*)'


def split_records(text: str) -> str:
    """Split file content into records, including the header, and strip the line endings."""
    quoted, plain = (
        f"regexp_extract_all({text}, r'{r}', 1)" for r in (_RECORD, _UNQUOTED_RECORD)
    )
    return f"""IF(contains({text}, '"'), {quoted}, {plain})"""


def split_fields(record: str) -> str:
    """Split a record into unquoted field values."""
    return f"transform({raw_fields(record)}, raw -> {_unquote('raw')})"


def raw_fields(record: str) -> str:
    """Split a record into raw fields, preserving their quotes."""
    return f"""CASE
        WHEN {record} = '' THEN array()
        WHEN contains({record}, '"') THEN regexp_extract_all(',' || {record}, r',({_FIELD})', 1)
        ELSE split({record}, ',', -1) END"""


def has_digits_only(record: str) -> str:
    """Check that a record is non-empty and each field is null or all digits, optionally quoted."""
    return f"({record} != '' AND {record} RLIKE r'{_DIGIT_RECORD}')"


def digit_fields(record: str) -> str:
    """Split a record that satisfies ``has_digits_only`` into fields, dropping redundant quotes."""
    return f"""split(replace({record}, '"', ''), ',', -1)"""


def field_value(raw: str) -> str:
    """Return the unquoted value of an element of ``raw_fields``.

    The lambda makes Spark compile each column separately. Without it, code generation puts all
    field conversions in one method, which is too large for the JVM to optimise.
    """
    unquoted = f"transform(array({raw}), raw -> {_unquote('raw')})[0]"
    return f"""CASE WHEN startswith({raw}, '"') THEN {unquoted} WHEN {raw} != '' THEN {raw} END"""


def has_open_quote(record: str) -> str:
    """Check whether the last field of a record has an unclosed quote."""
    return f"""(contains({record}, '"') AND {record} RLIKE r'{_OPEN_RECORD}')"""


def quote_all(fields: str) -> str:
    """Format a CSV record with every field quoted; nulls become empty strings."""
    quoted = """concat('"', replace(coalesce(value, ''), '"', '""'), '"')"""
    return f"array_join(transform({fields}, value -> {quoted}), ',')"


def _unquote(raw: str) -> str:
    content, suffix = (
        f"regexp_extract({raw}, r'{_QUOTED_FIELD_PARTS}', {i})" for i in (1, 2)
    )
    return f"""CASE
        WHEN startswith({raw}, '"') THEN replace({content}, '""', '"') || {suffix}
        WHEN {raw} != '' THEN {raw} END"""
