"""Checked conversion of wide extracts to their declared types, a record batch at a time.

The rules are those of ``functions.cells``.  Hundreds of SQL expressions make a
slow projection, and so does handing hundreds of text columns to Python.  So the
number cells of a row travel as one text, which Arrow's CSV reader parses as a
whole.  It is more lenient than the rules: a batch with any cell that isn't
plainly spelled is checked cell by cell instead, each distinct text once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyarrow import csv

from tallyframe.functions.cells import (
    BOOLEAN_FALSE, BOOLEAN_TRUE, INTEGER_RANGE, INTEGER_TEXT, NUMBER_TEXT, STORED_TYPE, quoted)

ARROW_TYPE = {"bigint": pa.int64(), "int": pa.int32(), "smallint": pa.int16(), "double": pa.float64(), "boolean": pa.bool_()}
#: Types whose cells are packed, in groups that share a spelling.
PACKED_TYPES = (("UTINYINT", "SMALLINT", "INTEGER"), ("DOUBLE",))


def packed_sql(columns: Sequence[str]) -> str:
    """SQL for one binary value with a row's text cells: U+001F before, between and after them, then a line end.

    The byte FF, which no text contains, stands for NULL.
    """
    cells = ", ".join(map(quoted, columns))
    return f"CAST(concat('\\u001F', array_join(array({cells}), '\\u001F', CAST(X'FF' AS STRING)), '\\u001F\\n') AS BINARY)"


def batch_typer(columns: Sequence[str], logical_types: dict[str, str],
                packs: Sequence[Sequence[str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that returns ``columns``, with those in ``logical_types`` typed.

    Its input has the columns that aren't packed, by name, and then one column for each of ``packs``.
    It holds all that it needs, so that executors run it without this package.
    """
    integer, number = (re.compile(text.removesuffix(r"\z")) for text in (INTEGER_TEXT, NUMBER_TEXT))
    words = dict.fromkeys(BOOLEAN_TRUE, True) | dict.fromkeys(BOOLEAN_FALSE, False)
    ranges, stored = INTEGER_RANGE, {t: ARROW_TYPE[STORED_TYPE[t]] for t in set(logical_types.values())}

    def value(text: str, logical: str) -> int | float | bool | None:
        if logical == "BOOLEAN":
            return words.get(text.lower())
        if logical == "DOUBLE":
            return float(text) if number.fullmatch(text) else None
        whole = integer.fullmatch(text)
        low, high = ranges[logical]
        return int(whole[1]) if whole and low <= int(whole[1]) <= high else None

    def typed(column: pa.Array, name: str) -> pa.Array:
        logical = logical_types.get(name)
        if logical is None:
            return column
        coded = column.dictionary_encode()
        texts = coded.dictionary.to_pylist()
        values = [value(text, logical) for text in texts]
        if None in values:
            raise ValueError(f"cell of column {name} does not fit {logical}: {texts[values.index(None)]}")
        return pa.array(values, stored[logical]).take(coded.indices)

    def parsed(rows: list[bytes], names: Sequence[str]) -> list[pa.Array] | None:
        """The typed columns of packed rows, or None if a cell isn't plainly spelled."""
        data = b"".join(rows)
        if not rows or b"\x1f\x1f" in data:  # an empty text is no NULL
            return None
        data = data.replace(b"\xff", b"")
        plain = b"0123456789-\x1f\n"
        if logical_types[names[0]] == "DOUBLE":
            plain += b".eE"
        elif b"\x1f." in data:
            return None
        else:
            data = data.replace(b".0\x1f", b"\x1f")
        if data.translate(None, plain):
            return None
        # An unsigned byte has just the range of its logical type.
        types = {n: pa.uint8() if logical_types[n] == "UTINYINT" else stored[logical_types[n]] for n in names}
        try:
            table = csv.read_csv(
                pa.BufferReader(data), csv.ReadOptions(use_threads=False, block_size=len(data) + 1, column_names=["", *names, " "]),
                csv.ParseOptions(delimiter="\x1f", quote_char=False, ignore_empty_lines=False),
                csv.ConvertOptions(column_types=types, include_columns=names, null_values=[""]))
        except pa.ArrowInvalid:
            return None
        if table.num_rows != len(rows):  # a cell with a line end
            return None
        return [table[n].combine_chunks().cast(stored[logical_types[n]]) for n in names]

    def unpacked(rows: list[bytes], names: Sequence[str]) -> list[pa.Array]:
        cells = [row[1:-2].split(b"\x1f") for row in rows]
        for row in cells:
            if len(row) != len(names):
                raise ValueError(f"a cell of the columns {names[0]} to {names[-1]} does not fit its type: it contains U+001F")
        return [typed(pa.array([None if row[i] == b"\xff" else row[i].decode(errors="replace") for row in cells], pa.string()), name)
                for i, name in enumerate(names)]

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            single = len(batch.columns) - len(packs)
            found = {n: typed(c, n) for n, c in zip(batch.schema.names[:single], batch.columns)}
            for names, column in zip(packs, batch.columns[single:]):
                rows = column.to_pylist()
                found.update(zip(names, parsed(rows, names) or unpacked(rows, names)))
            yield pa.RecordBatch.from_arrays([found[c] for c in columns], list(columns))

    return batches
