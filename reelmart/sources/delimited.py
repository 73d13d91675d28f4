"""The tab-separated text format used for database bulk loads.

Each line is one row, without quoting. Null is ``\\N``, booleans are ``t`` and ``f``, and strings
escape backslashes, tabs and line breaks. Spark's CSV source supports neither these booleans nor
these escapes and cannot report why it rejects a line, so lines are encoded and parsed with column
expressions.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    regexp_replace,
    replace,
    split,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

NULL = "\\N"

# Maps the letter of each backslash escape sequence to the character it represents.
_ESCAPES = {"t": "\t", "n": "\n", "r": "\r"}


@dataclass(frozen=True)
class LineFormat:
    """Encodes, validates and parses lines for ``schema``. ``required`` fields must not be null."""

    schema: StructType
    required: Collection[str] = ()

    def encode(self) -> Column:
        """Encode the schema's columns as one line, without a line terminator."""
        encoded_fields = (
            _encode(col(field.name), field.dataType) for field in self.schema
        )
        return concat_ws("\t", *(coalesce(text, lit(NULL)) for text in encoded_fields))

    def accepts(self, line: Column) -> Column:
        """Return a non-null boolean column indicating whether the line is well formed.

        A single regex checks the format and range of all fields, so lines are validated without
        being split. Atomic groups keep matching time linear on any input.
        """
        *leading_patterns, last_pattern = map(self._pattern, self.schema)
        prefix_pattern = "".join(rf"(?>{pattern}\t)" for pattern in leading_patterns)
        return line.isNotNull() & line.rlike(rf"\A{prefix_pattern}{last_pattern}\z")

    def decode(self, line: Column) -> dict[str, Column]:
        """Parse a well-formed line into typed columns, keyed by field name."""
        raw_fields = split(line, "\t", -1)
        return {
            field.name: _decode(get(raw_fields, index), field.dataType)
            for index, field in enumerate(self.schema)
        }

    def first_fault(self, line: Column) -> Column:
        """Return the name of the first invalid field.

        Returns ``field_count`` instead if the line is null or has the wrong number of fields.
        """
        raw_fields = split(line, "\t", -1)
        reason = when(
            ~array_size(raw_fields).eqNullSafe(len(self.schema)), "field_count"
        )
        for index, field in enumerate(self.schema):
            is_valid = get(raw_fields, index).rlike(rf"\A{self._pattern(field)}\z")
            reason = reason.when(~is_valid, field.name)
        return reason

    def write(self, rows: DataFrame, path: str, rows_per_file: int) -> None:
        """Write the rows to a new directory of UTF-8 text files without headers."""
        lines_df = rows.select(self.encode())
        lines_df.write.option("maxRecordsPerFile", rows_per_file).text(
            path, lineSep="\n"
        )

    def _pattern(self, field: StructField) -> str:
        null_pattern = "" if field.name in self.required else r"|\\N"
        return f"(?:{_regex_for_type(field.dataType)}{null_pattern})"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a ``raw_line`` column, one row per line."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "raw_line")


def _regex_for_type(data_type: DataType) -> str:
    """Return a regex for valid values. A cast would also allow spaces, plus signs and exponents."""
    match data_type:
        case StringType():
            return r"[^\t]*+"
        case BooleanType():
            return "[tf]"
        case LongType():
            return _signed_int_regex(64)
        case IntegerType():
            return _signed_int_regex(32)
        case DecimalType(precision=precision, scale=scale) if 0 < scale < precision:
            return rf"-?0*[0-9]{{1,{precision - scale}}}(?:\.[0-9]{{1,{scale}}})?"
    raise TypeError(f"cannot read {data_type.simpleString()} from delimited text")


def _signed_int_regex(bits: int) -> str:
    return f"{_bounded_int_regex(2 ** (bits - 1) - 1)}|-{_bounded_int_regex(2 ** (bits - 1))}"


def _bounded_int_regex(max_value: int) -> str:
    """Return a regex for the integers from 0 to ``max_value``.

    A match has fewer digits, is the same length but lower at the first differing digit, or is equal.
    """
    digits = str(max_value)
    lower_patterns = (
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    )
    return f"0*(?:[0-9]{{1,{len(digits) - 1}}}|{'|'.join(lower_patterns)}|{digits})"


def _encode(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType():
            for letter, character in {"\\": "\\", **_ESCAPES}.items():
                value = replace(value, lit(character), lit("\\" + letter))
            return value
        case BooleanType():
            return when(value, "t").when(~value, "f")
        case DecimalType():
            return regexp_replace(value.cast("string"), r"(\.[0-9]+?)0+\z", "$1")
    return value.cast("string")


def _decode(text: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType():
            return when(~text.contains("\\"), text).when(text != NULL, _unescape(text))
        case BooleanType():
            return when(text != NULL, text == "t")
    return when(text != NULL, text.try_cast(data_type))


def _unescape(text: Column) -> Column:
    # A backslash starts an escape sequence only if an even number of backslashes precedes it.
    for letter, character in _ESCAPES.items():
        text = regexp_replace(text, rf"(?<!\\)((?:\\\\)*+)\\{letter}", "$1" + character)
    return replace(text, lit("\\\\"), lit("\\"))
