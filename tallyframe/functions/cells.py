"""Checked conversion of extract text cells to their declared types.

Spark's own CSV typing turns a misspelt cell into NULL without a word, and
casts reject the ``315.0`` spelling that integer columns take whenever a file
has an empty cell.  These expressions accept digits with or without ``.0`` in
integer columns, every numeric literal in double columns, booleans as
T/F/true/false in any case, compute a violation reason for every other
cell, and fail the job through ``raise_error`` when a typed scan meets one.

The expressions are built as SQL text: one parsed expression per column
keeps plan construction for 400-column extracts fast, and everything runs
JVM-side inside the scan's projection.  Integer cells are parsed as doubles,
which is exact below 2^53 and covers every rung up to INTEGER; text cells of
64-bit columns take an exact integer parse instead.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Declared logical types and the Spark type that stores each.  Spark has no
# unsigned byte, so the 0..255 type is kept in a smallint.
STORED_TYPE = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "SMALLINT": "smallint",
    "UTINYINT": "smallint",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
}

# Inclusive value ranges of the integer logical types.
INTEGER_RANGE = {
    "UTINYINT": (0, 255),
    "SMALLINT": (-32768, 32767),
    "INTEGER": (-(2**31), 2**31 - 1),
    "BIGINT": (-(2**63), 2**63 - 1),
}

NUMERIC_TYPES = ("BIGINT", "INTEGER", "SMALLINT", "UTINYINT", "DOUBLE")

# Optionally signed digits, with or without ".0": 315, -94, 315.0.
INTEGER_TEXT = r"^([+-]?[0-9]+)(\.0)?\z"
# Any decimal literal, with optional exponent: 49.95, .5, 1e3, -2.5E-3.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A non-zero digit behind the point, however far: also fractions too small for a double to hold.
FRACTION_TEXT = r"^[+-]?[0-9]*\.[0-9]*[1-9][0-9]*\z"
# Spellings of the two boolean values, compared after lower-casing.
BOOLEAN_TRUE = ("t", "true")
BOOLEAN_FALSE = ("f", "false")


def sql_string(text: str) -> str:
    """A SQL string literal (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _exact_long(c: str) -> str:
    return f"try_cast(regexp_extract({c}, {sql_string(INTEGER_TEXT)}, 1) AS BIGINT)"


def _in_range(c: str, logical: str, d: str) -> str:
    """SQL for whether text that matches ``INTEGER_TEXT`` holds a value of the type; ``d`` is its double parse."""
    lo, hi = INTEGER_RANGE[logical]
    return f"{_exact_long(c)} IS NOT NULL" if logical == "BIGINT" else f"{d} BETWEEN {lo} AND {hi}"


def violation_reason_sql(c: str, logical: str, parsed: str | None = None) -> str:
    """SQL for why text cell ``c`` does not fit ``logical``; NULL when it fits or is empty.

    Reasons: ``fractional`` (non-zero fraction in an integer column),
    ``out_of_range`` (outside the type's range), ``not_a_number`` (any other
    cell that is no literal of the type, such as ``1e3`` in an integer column)
    and ``not_boolean``.  Text columns never fail.  A typed scan refuses exactly
    the cells that have a reason.  ``parsed`` names a column already holding the
    cell's double parse.
    """
    if logical in INTEGER_RANGE:
        lo, hi = INTEGER_RANGE[logical]
        d = parsed or f"try_cast({c} AS DOUBLE)"
        return (
            f"CASE WHEN {c} IS NULL THEN NULL "
            f"WHEN {c} RLIKE {sql_string(INTEGER_TEXT)} THEN CASE WHEN {_in_range(c, logical, d)} THEN NULL ELSE 'out_of_range' END "
            f"WHEN NOT {c} RLIKE {sql_string(NUMBER_TEXT)} THEN 'not_a_number' "
            f"WHEN {c} RLIKE {sql_string(FRACTION_TEXT)} OR abs({d}) < 1e18 AND {d} % 1 != 0 THEN 'fractional' "
            f"WHEN {d} BETWEEN {lo} AND {hi} THEN 'not_a_number' ELSE 'out_of_range' END"
        )
    if logical == "DOUBLE":
        return f"CASE WHEN {c} IS NOT NULL AND NOT {c} RLIKE {sql_string(NUMBER_TEXT)} THEN 'not_a_number' END"
    if logical == "BOOLEAN":
        words = ", ".join(sql_string(w) for w in BOOLEAN_TRUE + BOOLEAN_FALSE)
        return f"CASE WHEN {c} IS NOT NULL AND NOT lower({c}) IN ({words}) THEN 'not_boolean' END"
    return "CAST(NULL AS STRING)"


def plainly_fits_sql(c: str, logical: str) -> str:
    """SQL for a quick test that only text cells without a ``violation_reason_sql`` pass, and nearly all of those."""
    if logical in INTEGER_RANGE:
        lo, hi = INTEGER_RANGE[logical]
        # One digit fewer than the largest value has.
        return f"{c} RLIKE {sql_string(f'^{"-?" if lo < 0 else ""}[0-9]{{1,{len(str(hi)) - 1}}}(\\.0)?\\z')}"
    if logical == "DOUBLE":
        return f"{c} RLIKE {sql_string(NUMBER_TEXT)}"
    return f"lower({c}) IN ({', '.join(map(sql_string, BOOLEAN_TRUE + BOOLEAN_FALSE))})" if logical == "BOOLEAN" else "true"


def any_violation_sql(c: str, logical: str, parsed: str, types: set[str]) -> str:
    """``violation_reason_sql`` for cells of several columns: ``logical`` is SQL for the type of the cell's column."""
    branches = " ".join(f"WHEN {sql_string(t)} THEN {violation_reason_sql(c, t, parsed)}" for t in sorted(types))
    return f"CASE {logical} {branches} END"


def comparable_cell_sql(c: str, logical: str, parsed: str) -> str:
    """SQL for a spelling of text cell ``c`` that two cells of a column share exactly if their typed values are equal.

    ``logical`` is SQL for the type of the cell's column; ``parsed`` holds the cell's double parse.
    """
    words = ", ".join(map(sql_string, BOOLEAN_TRUE))
    # Adding zero turns a negative zero into a positive one.
    return (f"CASE {logical} WHEN 'VARCHAR' THEN {c} WHEN 'BOOLEAN' THEN CAST(lower({c}) IN ({words}) AS STRING) "
            f"WHEN 'BIGINT' THEN CAST({_exact_long(c)} AS STRING) ELSE CAST({parsed} + 0.0D AS STRING) END")


def _fail(name: str, logical: str, c: str) -> str:
    message = sql_string(f"cell of column {name} does not fit {logical}: ")
    return f"raise_error(concat({message}, CAST({c} AS STRING)))"


def needs_parse(source_type: T.DataType, logical: str) -> bool:
    """Whether a column's typed form reads a shared double parse of its text."""
    return isinstance(source_type, T.StringType) and logical in NUMERIC_TYPES and logical != "BIGINT"


def parse_sql(name: str) -> str:
    """The one double parse of a text cell that the typed form then checks."""
    return f"try_cast({quoted(name)} AS DOUBLE)"


def typed_cell_sql(name: str, source_type: T.DataType, logical: str, parsed: str | None = None) -> str:
    """SQL converting extract column ``name`` to its declared type, failing the job on a bad cell.

    Text cells are parsed; cells the extract already stores as numbers are
    range-checked.  ``parsed`` names a column already holding
    ``parse_sql(name)``; computing it in an earlier projection keeps the
    parse to one per cell.
    """
    c = quoted(name)
    target = STORED_TYPE[logical]
    fail = _fail(name, logical, c)
    if isinstance(source_type, T.StringType):
        if logical in INTEGER_RANGE:
            if logical == "BIGINT":
                return f"CASE WHEN {c} IS NULL THEN NULL WHEN {_exact_long(c)} IS NOT NULL THEN {_exact_long(c)} ELSE {fail} END"
            d = quoted(parsed) if parsed else parse_sql(name)
            return (f"CASE WHEN {_in_range(c, logical, d)} AND {c} RLIKE {sql_string(INTEGER_TEXT)} "
                    f"THEN CAST({d} AS {target}) WHEN {c} IS NULL THEN NULL ELSE {fail} END")
        if logical == "DOUBLE":
            d = quoted(parsed) if parsed else parse_sql(name)
            return (f"CASE WHEN {d} IS NOT NULL AND {c} RLIKE {sql_string(NUMBER_TEXT)} THEN {d} "
                    f"WHEN {c} IS NULL THEN NULL ELSE {fail} END")
        if logical == "BOOLEAN":
            t_words = ", ".join(sql_string(w) for w in BOOLEAN_TRUE)
            f_words = ", ".join(sql_string(w) for w in BOOLEAN_FALSE)
            return (f"CASE WHEN {c} IS NULL THEN NULL WHEN lower({c}) IN ({t_words}) THEN true "
                    f"WHEN lower({c}) IN ({f_words}) THEN false ELSE {fail} END")
        return c
    if isinstance(source_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        if logical in INTEGER_RANGE:
            lo, hi = INTEGER_RANGE[logical]
            if logical == "BIGINT":
                return f"CAST({c} AS BIGINT)"
            return f"CASE WHEN {c} IS NULL OR {c} BETWEEN {lo} AND {hi} THEN CAST({c} AS {target}) ELSE {fail} END"
        if logical in ("DOUBLE", "VARCHAR"):
            return f"CAST({c} AS {target})"
    if isinstance(source_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        if logical in INTEGER_RANGE:
            lo, hi = INTEGER_RANGE[logical]
            return (f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} % 1 = 0 AND {c} BETWEEN {lo} AND {hi} "
                    f"THEN CAST({c} AS {target}) ELSE {fail} END")
        if logical in ("DOUBLE", "VARCHAR"):
            return f"CAST({c} AS {target})"
    if isinstance(source_type, T.BooleanType) and logical in ("BOOLEAN", "VARCHAR"):
        return f"CAST({c} AS {target})"
    raise TypeError(f"column {name}: cannot read {source_type.simpleString()} as {logical}")


def spelling_class_sql(c: str) -> str:
    """How a text cell is spelled: the first matching class wins.

    ``empty`` (NULL), ``integer`` (optionally signed digits),
    ``integer_dot_zero`` (optionally signed digits then ``.0``), ``decimal``
    (any other numeric literal), ``boolean_letter`` (T or F),
    ``boolean_word`` (true or false in any case), ``other``.
    """
    return (
        f"CASE WHEN {c} IS NULL THEN 'empty' "
        f"WHEN {c} RLIKE {sql_string(r'^[+-]?[0-9]+\z')} THEN 'integer' "
        f"WHEN {c} RLIKE {sql_string(r'^[+-]?[0-9]+[.]0\z')} THEN 'integer_dot_zero' "
        f"WHEN {c} RLIKE {sql_string(NUMBER_TEXT)} THEN 'decimal' "
        f"WHEN {c} IN ('T', 'F') THEN 'boolean_letter' "
        f"WHEN lower({c}) IN ('true', 'false') THEN 'boolean_word' "
        f"ELSE 'other' END"
    )
