"""Represent integer sets as 64-bit bitsets, with one row per ``block`` of 64 consecutive values.

For dense values, such as game ids and line numbers, this collapses many rows into one before a
shuffle. Set union and difference become ``|`` and ``& ~``. The encoding is exact for any integers.
"""

from pyspark.sql import DataFrame

from bestiary.operators.relational import derive


def block_index(value: str) -> str:
    """Build the expression for the ``block`` column of ``value``."""
    return f"shiftright({value}, 6) AS block"


def bitset_agg(value: str, where: str = "true") -> str:
    """Build an aggregate expression for one block's bitset, over the rows matching ``where``."""
    return f"bit_or(IF({where}, shiftleft(1L, int({value} & 63)), 0L))"


def bitset_contains(bitset: str, value: str) -> str:
    """Build a membership test for ``value``. ``bitset`` must belong to that value's block."""
    return f"getbit({bitset}, int({value} & 63)) = 1"


def unpack(df: DataFrame, bitset: str, output_col: str) -> DataFrame:
    """Explode each row's ``block`` and ``bitset`` into one row per value, in ``output_col``."""
    exploded = derive(df, _bit="explode(sequence(0, 63))").filter(
        bitset_contains(bitset, "_bit")
    )
    return derive(exploded, **{output_col: "block * 64 + _bit"}).drop("_bit", "block")
