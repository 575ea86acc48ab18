"""Conversions from the loose values of the sources to the typed values of the catalogue."""

from collections.abc import Iterable

# Fixed codes defined by the source data.
ENGLISH_LANGUAGE_ID = 9
DAMAGE_CLASSES = {1: "status", 2: "physical", 3: "special"}
STATS = {
    1: "hp",
    2: "attack",
    3: "defense",
    4: "sp_attack",
    5: "sp_defense",
    6: "speed",
}


def parse_integer(text: str, number_type: str) -> str:
    """Parse ``text`` as an integer, returning null for invalid input or on overflow.

    Accepts ASCII digits with an optional sign and surrounding whitespace. The regex is needed
    because a plain cast also ignores control characters.
    """
    return rf"IF({text} RLIKE r'\A\s*[+-]?[0-9]+\s*\z', try_cast({text} AS {number_type}), NULL)"


def is_malformed_integer(text: str, number_type: str) -> str:
    """Check whether ``text`` is non-empty but fails to parse as ``number_type``. Never null."""
    return (
        f"(coalesce({text}, '') != '' AND {parse_integer(text, number_type)} IS NULL)"
    )


def int_to_boolean(number: str) -> str:
    """Convert 0 to false and any other number to true, preserving nulls."""
    return f"({number} != 0)"


def damage_class(code: str) -> str:
    """Map a damage class code to its name, or to null if the code is unknown."""
    branches = " ".join(
        f"WHEN {number} THEN '{name}'" for number, name in DAMAGE_CLASSES.items()
    )
    return f"CASE {code} {branches} END"


def null_if_empty(text: str) -> str:
    """Replace an empty string with null."""
    return f"IF({text} = '', NULL, {text})"


def zero_if_null(number: str) -> str:
    """Replace null with 0."""
    return f"coalesce({number}, 0)"


def single_line(text: str) -> str:
    """Collapse runs of form feeds, carriage returns and line feeds to a space. Null becomes ''."""
    return rf"regexp_replace(coalesce({text}, ''), r'[\f\r\n]+', ' ')"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    return f"timestamp_micros({micros} - pmod({micros}, 3600000000))"


def all_non_null(columns: Iterable[str]) -> str:
    """Check whether all of the columns are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def count_non_null(values: Iterable[str]) -> str:
    """Count the non-null values within a row."""
    return "(" + " + ".join(f"int({value} IS NOT NULL)" for value in values) + ")"


def sum_non_null(numbers: Iterable[str]) -> str:
    """Sum values within a row. Like SUM, skip nulls and return null if all values are null."""
    numbers = list(numbers)
    total = " + ".join(f"coalesce({number}, 0L)" for number in numbers)
    return f"IF(coalesce({', '.join(numbers)}) IS NULL, NULL, {total})"


def is_one_of(number: str, values: Iterable[int]) -> str:
    """Build a ``number IN (values)`` predicate, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(str(int(value)) for value in values)
    return f"{number} IN ({in_list})" if in_list else "false"
