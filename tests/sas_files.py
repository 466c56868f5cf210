"""Build small 32-bit SAS7BDAT files whose first page holds both metadata and the first rows."""

import re
import struct
from collections.abc import Mapping, Sequence
from itertools import accumulate, batched

from pandas.io.sas import sas_constants

HEADER_BYTES = 1024
PAGE_BYTES = 4096

_LATIN_1 = 29
_ROWS_ON_FIRST_PAGE = 5
_ROWS_PER_PAGE = 50

# Width in bytes of each string column, or None for numeric columns.
ColumnWidths = Mapping[str, int | None]


def build_sas_file(
    widths: ColumnWidths, records: Sequence, byte_order: str, compressed: bool = False
) -> bytes:
    """Serialize records as a SAS7BDAT file. `byte_order` is "<" or ">"."""

    def encode_value(value, width: int | None) -> bytes:
        if width:
            return (value or "").encode("latin-1").ljust(width)
        return struct.pack(f"{byte_order}d", float("nan") if value is None else value)

    rows = [b"".join(map(encode_value, record, widths.values())) for record in records]
    subheaders = _build_subheaders(widths, len(rows), byte_order, compressed)
    pages = [
        _build_page(subheaders, rows[:_ROWS_ON_FIRST_PAGE], byte_order, compressed)
    ]
    for page_rows in batched(rows[_ROWS_ON_FIRST_PAGE:], _ROWS_PER_PAGE):
        pages.append(_build_page([], page_rows, byte_order, compressed))

    header = bytearray(sas_constants.magic.ljust(HEADER_BYTES, b"\0"))
    header[sas_constants.endianness_offset] = byte_order == "<"
    header[sas_constants.encoding_offset] = _LATIN_1
    sizes = HEADER_BYTES, PAGE_BYTES, len(pages)
    struct.pack_into(
        f"{byte_order}III", header, sas_constants.header_size_offset, *sizes
    )
    return bytes(header) + b"".join(pages)


def _build_subheaders(
    widths: ColumnWidths, row_count: int, byte_order: str, compressed: bool
) -> list[bytes]:
    def pack(fmt: str, *values) -> bytes:
        return struct.pack(byte_order + fmt, *values)

    sizes = [width or 8 for width in widths.values()]
    compression = sas_constants.rle_compression if compressed else b""
    text = (bytes(12) + compression).ljust(32, b"\0") + "".join(widths).encode()
    name_offsets = accumulate(map(len, widths), initial=32)
    name_pointers = [
        pack("2xHH2x", offset, len(name)) for name, offset in zip(widths, name_offsets)
    ]
    columns = zip(widths.values(), accumulate(sizes, initial=0))
    attributes = [
        pack("II2xBx", offset, width or 8, 2 if width else 1)
        for width, offset in columns
    ]
    row_size_fields = sum(sizes), row_count, len(sizes), _ROWS_ON_FIRST_PAGE
    return [
        pack("I16xII8xI20xI416x", 0xF7F7F7F7, *row_size_fields),
        pack("II4x", 0xF6F6F6F6, len(sizes)),
        pack("iH", -3, len(text)) + text[2:],
        pack("i8x", -1) + b"".join(name_pointers) + bytes(8),
        pack("i8x", -4) + b"".join(attributes) + bytes(8),
        *[pack("i48x", -1026)] * len(sizes),
    ]


def _build_page(
    subheaders: list[bytes], rows: Sequence[bytes], byte_order: str, compressed: bool
) -> bytes:
    """Build one page.

    Subheaders and compressed rows are stored at the end of the page and referenced by pointers.
    Uncompressed rows have no pointers.
    """
    entries = [(subheader, 0, 0) for subheader in subheaders]
    page_type = (
        sas_constants.page_mix_type if subheaders else sas_constants.page_data_type
    )
    if compressed:
        flags = (
            sas_constants.compressed_subheader_id,
            sas_constants.compressed_subheader_type,
        )
        entries += [(_run_length_encode(row), *flags) for row in rows]
        page_type, rows = sas_constants.page_meta_type, []

    subheader_data = b"".join(content for content, *_ in entries)
    page = struct.pack(
        f"{byte_order}16xHHH2x", page_type, len(entries) + len(rows), len(entries)
    )
    offset = PAGE_BYTES - len(subheader_data)
    for content, *flags in entries:
        page += struct.pack(f"{byte_order}IIBB2x", offset, len(content), *flags)
        offset += len(content)
    page += bytes(len(page) % 8) + b"".join(rows)
    return page.ljust(PAGE_BYTES - len(subheader_data), b"\0") + subheader_data


def _run_length_encode(row: bytes) -> bytes:
    """Compress a row with RLE: 0xF0+ encodes 2 or more zeros, 0x80+ prefixes 1 or more literals."""
    return b"".join(
        (
            bytes([0xF0 + len(zeros) - 2])
            if zeros
            else bytes([0x80 + len(literals) - 1]) + literals
        )
        for zeros, literals in re.findall(rb"(\0{2,17})|(\0|[^\0]{1,16})", row)
    )
