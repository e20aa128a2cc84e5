"""Read ZIP archives as numbered text lines.

Python only validates and decompresses each archive, emitting its members in blocks of complete
lines. The blocks are shuffled before Spark splits and parses them, so the lines of one very large
archive are distributed across all executors.
"""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastegrid.operators.skew import skew_join
from tastegrid.runtime.staging import materialize, repartition_if_small
from tastegrid.sources.delimited import parse_lines
from tastegrid.sources.tables import SCHEMAS

# File names (matched at any directory depth) and encoding of the ratings and catalog members.
RATINGS_MEMBER = "ratings.dat"
MOVIES_MEMBER = "movies.dat"
MEMBER_ENCODING = "ISO-8859-1"

_BLOCK_BYTES = 16 << 10
_BATCH_BYTES = 8 << 20
_BLOCK_SCHEMA = pa.schema(
    [
        ("archive_id", pa.int64()),
        ("file_name", pa.string()),
        ("damage", pa.string()),
        ("member", pa.string()),
        ("first_line_no", pa.int64()),
        ("text", pa.string()),
    ]
)

# Errors raised by `zipfile` and its codecs for truncated, corrupt, encrypted or unsupported data.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def unpack_archives(
    archives: DataFrame,
    members: Collection[str] | None = None,
    *,
    encoding: str = MEMBER_ENCODING,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Unpack archives for `extract_member_lines` and `get_integrity_checks`.

    Expects the columns `archive_id`, `file_name` and `zip_bytes`. `members` lists the base names
    of the files to read (default: all). An archive is corrupt if it is not a complete ZIP file or
    any member, selected or not, fails its checksum. No lines are extracted from a corrupt archive.
    """

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for batch in batches:
            for archive_id, file_name, zip_bytes in zip(*batch.columns):
                metadata = {
                    "archive_id": archive_id.as_py(),
                    "file_name": file_name.as_py(),
                }
                for block in _read_archive(
                    zip_bytes.as_py(), members, encoding, block_bytes
                ):
                    buffer.append(metadata | block)
                    buffer_size += len(block.get("text", ""))
                    if buffer_size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, _BLOCK_SCHEMA)
                        buffer, buffer_size = [], 0
            yield pa.RecordBatch.from_pylist(buffer, _BLOCK_SCHEMA)
            buffer, buffer_size = [], 0

    input_df = archives.select("archive_id", "file_name", "zip_bytes")
    return (
        repartition_if_small(input_df)
        .mapInArrow(unpack_batches, from_arrow_schema(_BLOCK_SCHEMA))
        .hint("rebalance")
    )


def extract_member_lines(
    unpacked: DataFrame, member_name: str | None = None
) -> DataFrame:
    """Return (`archive_id`, `member`, `line_no`, `line_text`), optionally for one member name."""
    blocks = (
        unpacked if member_name is None else unpacked.where(_base_name() == member_name)
    )
    corrupt_ids = materialize(damaged_archives(unpacked).select("archive_id"))
    blocks = skew_join(blocks, corrupt_ids, "archive_id", "left_anti")
    lines = blocks.select(
        "*", F.posexplode(F.split("text", "\n")).alias("offset", "line_text")
    )
    line_no = F.col("first_line_no") + F.col("offset")
    return lines.select("archive_id", "member", line_no.alias("line_no"), "line_text")


def parse_members(unpacked: DataFrame, member_name: str) -> DataFrame:
    """Parse the lines of all ratings members or all catalog members with the matching schema."""
    return parse_lines(
        extract_member_lines(unpacked, member_name),
        SCHEMAS[member_name.removesuffix(".dat")],
    )


def get_integrity_checks(unpacked: DataFrame) -> DataFrame:
    """Return one row per archive: `archive_id`, `file_name` and any read error in `damage`."""
    return unpacked.where(F.col("member").isNull()).select(
        "archive_id", "file_name", "damage"
    )


def damaged_archives(unpacked: DataFrame) -> DataFrame:
    return get_integrity_checks(unpacked).where(F.col("damage").isNotNull())


def _base_name() -> Column:
    return F.substring_index("member", "/", -1)


def _read_archive(
    zip_bytes: bytes, members: Collection[str] | None, encoding: str, block_bytes: int
) -> Iterator[dict]:
    """Yield text blocks from an archive's members, followed by its integrity check result.

    Each member is decompressed once and read to the end, which verifies its checksum.
    """
    error_message = None
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        for member in archive.infolist():
            with archive.open(member) as stream:
                line_no = 1
                if members is None or member.filename.rpartition("/")[2] in members:
                    while block := stream.read(block_bytes) + stream.readline():
                        text = (
                            block.decode(encoding)
                            .replace("\r\n", "\n")
                            .removesuffix("\n")
                        )
                        yield {
                            "member": member.filename,
                            "first_line_no": line_no,
                            "text": text,
                        }
                        line_no += block.count(b"\n")
                while stream.read(_BATCH_BYTES):
                    pass
    except _ARCHIVE_READ_ERRORS as error:
        error_message = f"{type(error).__name__}: {error}"
    yield {"damage": error_message}
