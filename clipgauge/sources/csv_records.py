"""Parse all incoming CSV files with Python's ``csv`` module, regardless of their size or location.

Spark's reader applies one header to all files, assumes one line ending per file, and does not expose a record's field
count. It therefore cannot read or audit files whose layouts differ.
"""

import csv
import io
import re
from collections.abc import Iterator

import pyarrow as pa

from clipgauge.sources.folders import resolve_arrow_path

Record = list[str]

_FIELD_SIZE_LIMIT = 2**31 - 1
_BARE_CR_PATTERN = re.compile(r"\r(?!\n)")
# Decoded text never contains a lone surrogate, so it is a safe placeholder for a CR that must not end a record.
_CR_PLACEHOLDER = "\ud800"


def _parse_records(stream: pa.NativeFile) -> Iterator[Record]:
    """Yield records, starting with the header. Records end at LF, CRLF or EOF; empty lines are skipped.

    A quote starts a quoted field only as the field's first character, and is literal elsewhere. Quoted fields
    may contain commas, line breaks and doubled quotes. Backslashes are not escape characters.
    """
    csv.field_size_limit(_FIELD_SIZE_LIMIT)
    has_placeholder = False

    def mask_bare_cr(_: re.Match) -> str:
        nonlocal has_placeholder
        has_placeholder = True
        return _CR_PLACEHOLDER

    with io.TextIOWrapper(stream, "utf-8-sig", errors="replace", newline="\n") as lines:
        for record in filter(
            None, csv.reader(_BARE_CR_PATTERN.sub(mask_bare_cr, line) for line in lines)
        ):
            yield (
                [field.replace(_CR_PLACEHOLDER, "\r") for field in record]
                if has_placeholder
                else record
            )
            has_placeholder = False


def file_records(uri: pa.Scalar) -> Iterator[Record]:
    """Read records from the file at ``uri``, detecting compression from the file extension."""
    file_system, path = resolve_arrow_path(uri.as_py())
    return _parse_records(file_system.open_input_stream(path, buffer_size=2**16))


def text_records(text: pa.Scalar) -> Iterator[Record]:
    """Parse records from a scalar holding a whole file's contents. A null value yields no records."""
    return _parse_records(pa.BufferReader(text.as_buffer() if text.is_valid else b""))


def read_header(records: Iterator[Record]) -> list[str] | None:
    """Consume the first record as column names, stripping whitespace and quotes. Return None if there are no records."""
    header = next(records, None)
    return header and [name.strip().strip('"').strip() for name in header]
