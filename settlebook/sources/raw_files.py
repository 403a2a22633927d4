"""Executor-side access to raw files: listing, computing splits and reading the lines of a split.

Spark's built-in file sources skip names that start with `_` or `.`, treat subfolders as
partitions, infer the codec from the extension, and fail the whole read on one corrupt file. None
of that suits files named by a third party, so they are opened with PyArrow, which supports mounted
folders, HDFS, S3, GCS and Azure. This module is pickled by value so that it ships with the tasks.
"""

import bz2
import gzip
import io
import re
import sys
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_BYTES = 4 * 2**20
# A file with a longer line, such as a zero-filled file from a failed transfer, is reported as
# unreadable. That line could run a task out of memory and so block all other files.
_MAX_LINE_BYTES = 64 * 2**20
# Magic-byte patterns of the compression formats, mapped to the functions that open them.
_DECOMPRESSORS = {rb"\x1f\x8b\x08": gzip.open, rb"BZh[1-9]1AY&SY": bz2.open}
_READ_ERRORS = (OSError, EOFError, zlib.error, pa.ArrowInvalid)


class FileSplit(NamedTuple):
    """The lines that start within a byte range. A compressed file is one split with `end=None`."""

    file_name: str
    start: int
    end: int | None


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), ":/@"))


class RawFolder:
    """Reader for the regular files directly in a folder."""

    def __init__(self, uri: str):
        self._files, self._path = resolve_file_system(uri)

    def listing(self) -> Iterator[tuple]:
        """Yield each file's name, size and mtime (UTC), or nothing if the folder is missing."""
        for info in self._files.get_file_info(
            FileSelector(self._path, allow_not_found=True)
        ):
            if info.is_file:
                yield _decode_file_name(
                    info
                ), info.size, info.mtime and info.mtime.replace(tzinfo=None)

    def has(self, name: str) -> bool:
        """Return whether the file exists. If the lookup fails, it is assumed to exist."""
        if "/" in name or "\0" in name:
            return False
        try:
            return self._files.get_file_info(f"{self._path}/{name}").is_file
        except _READ_ERRORS:
            return True

    def splits(self, name: str, split_bytes: int) -> list[FileSplit]:
        """Return at least one split for any name, so that `measure` reports on every file."""
        if not self.has(name):
            return [FileSplit(name, 0, 0)]
        try:
            with self._open(name) as file:
                is_compressed = _open_decompressed(file) is not file
                size = file.seek(0, io.SEEK_END)
        except _READ_ERRORS:
            return [FileSplit(name, 0, None)]
        if is_compressed:
            return [FileSplit(name, 0, None)]
        start_offsets = range(0, max(size, 1), split_bytes)
        return [
            FileSplit(name, start, min(start + split_bytes, size))
            for start in start_offsets
        ]

    def measure(self, split: FileSplit) -> tuple[int, str | None]:
        """Return (line count, None) for a split, or (0, error message) if it is unreadable."""
        try:
            return sum(block.count(b"\n") + 1 for block in self._blocks(split)), None
        except _READ_ERRORS as error:
            return 0, " ".join(f"{type(error).__name__}: {error}".split())

    def lines(
        self, splits: Iterable[tuple[FileSplit, int]]
    ) -> Iterator[pa.RecordBatch]:
        """Yield record batches of file_name, line_no and line, decoded as Latin-1.

        `splits` holds (split, first line number) pairs.
        """
        buffer, buffered_bytes = [], 0
        for split, line_no in splits:
            for block in self._blocks(split):
                buffer.append((split.file_name, line_no, block.decode("latin-1")))
                line_no += block.count(b"\n") + 1
                buffered_bytes += len(block) + 1
                if buffered_bytes >= _BLOCK_BYTES:
                    yield _build_line_batch(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield _build_line_batch(buffer)

    def _open(self, name: str) -> io.BufferedReader:
        return io.BufferedReader(self._files.open_input_file(f"{self._path}/{name}"))

    def _blocks(self, split: FileSplit) -> Iterator[bytes]:
        """Yield blocks of complete lines, each block without its trailing line feed."""
        if split.start == split.end:
            return
        with self._open(split.file_name) as raw_file:
            file, end = (
                (raw_file, split.end)
                if split.end
                else (_open_decompressed(raw_file), sys.maxsize)
            )
            if split.start:
                file.seek(split.start - 1)
                _read_rest_of_line(file)
            while block := file.read(max(0, min(_BLOCK_BYTES, end - file.tell()))):
                if not block.endswith(b"\n"):
                    block += _read_rest_of_line(file)
                yield block.removesuffix(b"\n")


def _read_rest_of_line(file: io.BufferedIOBase) -> bytes:
    remainder = file.readline(_MAX_LINE_BYTES + 1)
    if len(remainder) > _MAX_LINE_BYTES:
        raise OSError(f"no line feed within {_MAX_LINE_BYTES} bytes")
    return remainder


def _decode_file_name(info: FileInfo) -> str:
    try:
        return info.base_name
    except UnicodeDecodeError as error:
        return error.object.decode(errors="replace")


def _open_decompressed(file: io.BufferedReader) -> io.BufferedIOBase:
    for signature, decompressor in _DECOMPRESSORS.items():
        if re.match(signature, file.peek(16)):
            return decompressor(file)
    return file


def _build_line_batch(blocks: list[tuple[str, int, str]]) -> pa.RecordBatch:
    file_names, first_line_numbers, texts = zip(*blocks)
    lines = pc.split_pattern(pa.array(texts), "\n")
    block_indices = pc.list_parent_indices(lines).to_numpy()
    line_no_offsets = np.array(first_line_numbers) - lines.offsets.to_numpy()[:-1]
    return pa.record_batch(
        {
            "file_name": pa.array(file_names).take(block_indices),
            "line_no": pa.array(
                np.arange(len(block_indices)) + line_no_offsets[block_indices],
                pa.int32(),
            ),
            "line": lines.values,
        }
    )
