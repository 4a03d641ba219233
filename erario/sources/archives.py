"""Landing archives: list the zip files and expand their members into lines.

A table of archives (path and bytes) is expanded by one task per archive. In a
landing folder, the directory of each archive is read first, and then every
member is unpacked by a task of its own, which reads only that member's bytes.
An archive may so be larger than any cell, task or disk. Members are unpacked
piece by piece and emitted in bounded Arrow batches. Only this step runs
Python on executors.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.session import spread, stage
from erario.sources.folders import open_file

# Ship the expansion functions by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXPANDED_SCHEMA = "archive string, member string, line_no bigint, line string"
MEMBER_SCHEMA = "archive string, member string, place bigint, packed bigint, size bigint, crc bigint, method int, flags int"
# Bytes unpacked at a time, and lines per Arrow batch at most.
PIECE_BYTES = 1 << 20
LINES_PER_BATCH = 8192
# Packed bytes that one task should read when members are dealt out.
PACKED_PER_TASK = 64 << 20


def archive_scan(files: DataFrame) -> DataFrame:
    """``path, modificationTime, length`` of the files whose path ends in ``.zip``.

    The ``content`` column is not read: column pruning keeps the scan to the
    three listed columns.
    """
    return files.where(F.col("path").endswith(".zip")).select("path", "modificationTime", "length")


def _line_batches(archive: str, member: str, pieces):
    """Arrow batches of the lines in successive byte pieces of one member.

    Latin-1 text is split at ``\\n``; one trailing ``\\r`` goes, and the
    empty piece after a final newline is not a line.
    """
    import pyarrow as pa

    def batches(lines, start):
        for i in range(0, len(lines), LINES_PER_BATCH):
            part = lines[i : i + LINES_PER_BATCH]
            columns = [pa.array([archive] * len(part)), pa.array([member] * len(part)),
                       pa.array(range(start + i, start + i + len(part)), pa.int64()), pa.array(part, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["archive", "member", "line_no", "line"])

    open_parts, start = [], 1
    for piece in pieces:
        end = piece.rfind(b"\n")
        if end < 0:
            open_parts.append(piece)
            continue
        text = b"".join([*open_parts, piece[:end]]).decode("latin-1").replace("\r\n", "\n")
        lines = text.removesuffix("\r").split("\n")
        yield from batches(lines, start)
        start += len(lines)
        open_parts = [piece[end + 1 :]]
    rest = b"".join(open_parts).decode("latin-1")
    if rest:
        yield from batches([rest.removesuffix("\r")], start)


def _expand_arrow(batches):
    """mapInArrow body: one input row per archive, output rows per member line."""
    import io
    import zipfile
    import zlib

    for batch in batches:
        paths, contents = batch.column("path"), batch.column("content")
        for i in range(batch.num_rows):
            path = paths[i].as_py()
            try:
                zf = zipfile.ZipFile(io.BytesIO(contents[i].as_py() or b""))
                infos = zf.infolist()
            except (zipfile.BadZipFile, zipfile.LargeZipFile, OSError, ValueError, NotImplementedError) as exc:
                raise RuntimeError(f"cannot open archive {path}: {exc}") from exc
            for info in infos:
                if info.is_dir():
                    continue
                try:
                    with zf.open(info) as fh:
                        yield from _line_batches(path, info.filename, iter(lambda: fh.read(PIECE_BYTES), b""))
                # zlib.error: damaged data; RuntimeError: a password; NotImplementedError: an unknown compression.
                except (zipfile.BadZipFile, zlib.error, OSError, ValueError, EOFError, RuntimeError) as exc:
                    raise RuntimeError(f"cannot read member {info.filename} of archive {path}: {exc}") from exc


def _list_members(batches):
    """mapInArrow body: one input row per archive path, output rows per member."""
    import io
    import zipfile

    import pyarrow as pa

    types = [pa.string(), pa.string(), *[pa.int64()] * 4, pa.int32(), pa.int32()]
    names = [field.split()[0] for field in MEMBER_SCHEMA.split(", ")]
    for batch in batches:
        for path in batch.column("path").to_pylist():
            try:
                with open_file(path) as fh:
                    # A small archive is read whole, as looking for its end may step before its start.
                    source = io.BytesIO(fh.read()) if fh.size() < PIECE_BYTES else fh
                    infos = [i for i in zipfile.ZipFile(source).infolist() if not i.is_dir()]
            except (zipfile.BadZipFile, OSError, ValueError, NotImplementedError) as exc:
                raise RuntimeError(f"cannot open archive {path}: {exc}") from exc
            rows = [(path, i.filename, i.header_offset, i.compress_size, i.file_size, i.CRC, i.compress_type, i.flag_bits) for i in infos]
            for at in range(0, len(rows), LINES_PER_BATCH):
                columns = zip(*rows[at : at + LINES_PER_BATCH])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _unpacked(fh, row: dict):
    """The bytes of one member, piece by piece; raises when they are damaged."""
    import zlib

    if row["flags"] & 1 or row["method"] not in (0, 8):
        raise ValueError("it is encrypted or packed by an unknown method")
    fh.seek(row["place"])
    head = fh.read(30)
    if head[:4] != b"PK\x03\x04":
        raise ValueError("no member starts where the archive's directory says")
    # The last two numbers of the local header are the lengths of the name and the extra field.
    fh.seek(row["place"] + 30 + int.from_bytes(head[26:28], "little") + int.from_bytes(head[28:30], "little"))
    inflate = zlib.decompressobj(-15) if row["method"] == 8 else None
    left, size, crc = row["packed"], 0, 0
    while left:
        packed = fh.read(min(left, PIECE_BYTES))
        if not packed:
            raise EOFError("the archive ends inside it")
        left -= len(packed)
        while packed:
            piece = inflate.decompress(packed, PIECE_BYTES) if inflate else packed
            packed = inflate.unconsumed_tail if inflate else b""
            size, crc = size + len(piece), zlib.crc32(piece, crc)
            yield piece
    rest = inflate.flush() if inflate else b""
    size, crc = size + len(rest), zlib.crc32(rest, crc)
    yield rest
    if (size, crc) != (row["size"], row["crc"]):
        raise ValueError("its checksum is wrong")


def _expand_members(batches):
    """mapInArrow body: one input row per member, output rows per line."""
    import zlib

    for batch in batches:
        for row in batch.to_pylist():
            try:
                with open_file(row["archive"]) as fh:
                    yield from _line_batches(row["archive"], row["member"], _unpacked(fh, row))
            except (zlib.error, OSError, ValueError, EOFError) as exc:
                raise RuntimeError(f"cannot read member {row['member']} of archive {row['archive']}: {exc}") from exc


def expand_files(files: DataFrame) -> DataFrame:
    """``archive, member, line_no, line`` of archives that tasks open by ``path`` (see ``folders.list_files``).

    Lines are as in ``archive_expand``. Each member is unpacked by itself and
    its checksum verified; a damaged one fails the job, naming it. The
    members are dealt out so that a task reads about ``PACKED_PER_TASK`` bytes.
    """
    paths = spread(files.select("path"), ["path"])
    members, _ = stage(paths.mapInArrow(_list_members, MEMBER_SCHEMA), "members")
    packed = members.agg(F.sum("packed")).first()[0] or 0
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, packed // PACKED_PER_TASK + 1)
    return members.repartition(int(tasks), "archive", "place").mapInArrow(_expand_members, EXPANDED_SCHEMA)


def archive_expand(archives: DataFrame) -> DataFrame:
    """``archive, member, line_no, line`` for every line of every archive member.

    ``archives`` needs ``path`` and ``content`` (a binary file listing).
    Latin-1 text is split at ``\\n``; one trailing ``\\r`` is removed; the empty
    piece after a final newline is not a line. Folder entries are skipped and
    member names keep their folders, so same-named members of sibling
    archives stay apart. An archive that cannot be opened fails the job,
    naming it.
    """
    # A listing is often a single split; without this one task would expand every archive.
    return spread(archives.select("path", "content"), ["path"]).mapInArrow(_expand_arrow, EXPANDED_SCHEMA)
