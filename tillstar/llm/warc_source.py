"""A Python data source that provides the ``warc`` format for ``spark.read`` and ``df.write``.

Each row is one WARC record. Predicates on header columns are pushed down and evaluated as soon as
the headers are parsed, so the content of filtered-out records is never decoded. Paths are opened
with PyArrow, so they may be local or on HDFS, S3 or GCS.
"""

from __future__ import annotations

import io
import operator
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillstar.llm.warc_records import encode_record, gzip_member, read_records

# Headers with a dedicated column. All others go in the ``other_headers`` map.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(HEADER_COLUMNS, pa.string()),
        "content_length": pa.int64(),
        "other_headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, values: value in values,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 4096


class WarcSource(datasource.DataSource):
    """Reads a WARC file or directory, and appends WARC files to a directory.

    Read options are ``partitionBytes``, the size limit for packing small files into one partition,
    and ``payloads``, which if false skips decoding and leaves the content columns null. A malformed
    archive fails the read. Write options are ``fileBytes`` and ``gzipLevel`` (0 for uncompressed).
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(RECORD_SCHEMA)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are never overwritten; append, or name a new folder"
            )
        return WarcWriter(self.options)


class WarcReader(datasource.DataSourceReader):
    """Packs whole files into input partitions, and filters records by their headers."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self._path = _resolve_path(options["path"])
        self._partition_bytes = int(options.get("partitionBytes", 128 << 20))
        self._payloads = options.get("payloads", "true").lower() == "true"
        self._filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self._filters = [
            predicate for predicate in filters if _is_header_predicate(predicate)
        ]
        return [
            predicate for predicate in filters if not _is_header_predicate(predicate)
        ]

    def partitions(self) -> list[datasource.InputPartition]:
        groups, size = [[]], 0
        for archive in _list_archives(self._path):
            if groups[-1] and size + archive.size > self._partition_bytes:
                groups.append([])
                size = 0
            groups[-1].append(archive.path)
            size += archive.size
        return [datasource.InputPartition(paths) for paths in groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            size += len(row.get("payload", b""))
            if size >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    def _rows(self, path: str) -> Iterator[dict]:
        filesystem, _ = fs.FileSystem.from_uri(self._path)
        with io.BufferedReader(filesystem.open_input_file(path), 1 << 20) as file:
            for headers, read_block in read_records(file):
                row = {
                    c: headers.pop(name.lower(), None)
                    for c, name in HEADER_COLUMNS.items()
                }
                row["content_length"] = int(headers.pop("content-length"))
                if all(
                    _evaluate_predicate(predicate, row) for predicate in self._filters
                ):
                    content = (
                        _split_http_message(read_block(), row["content_type"])
                        if self._payloads
                        else {}
                    )
                    yield {**row, **content, "other_headers": headers, "file": path}


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes hidden files and renames them on commit, so failed task attempts are never read."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self._path = _resolve_path(options["path"])
        self._file_bytes = int(options.get("fileBytes", 1 << 30))
        self._level = int(options.get("gzipLevel", 3))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, output_dir = fs.FileSystem.from_uri(self._path)
        filesystem.create_dir(output_dir)
        slices = (
            batch[i : i + 256] for batch in iterator for i in range(0, len(batch), 256)
        )
        records = (self._encode(row) for rows in slices for row in rows.to_pylist())
        names = []
        for first_record in records:
            names.append(f"{uuid.uuid4().hex}.warc{'.gz' if self._level else ''}")
            with filesystem.open_output_stream(
                f"{output_dir}/.{names[-1]}", None, 1 << 20
            ) as file:
                size = 0
                for record in chain([first_record], records):
                    size += file.write(record)
                    if size >= self._file_bytes:
                        break
        return _WarcCommitMessage(names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, output_dir = fs.FileSystem.from_uri(self._path)
        filesystem.create_dir(output_dir)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{output_dir}/.{name}", f"{output_dir}/{name}")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, output_dir = fs.FileSystem.from_uri(self._path)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            filesystem.delete_file(f"{output_dir}/.{name}")

    def _encode(self, row: dict) -> bytes:
        headers = {name: row.get(column) for column, name in HEADER_COLUMNS.items()}
        headers |= row.get("other_headers") or {}
        block = (row.get("http_head") or b"") + (row.get("payload") or b"")
        record = encode_record(
            {n: value for n, value in headers.items() if value is not None}, block
        )
        return gzip_member(record, self._level) if self._level else record


def _resolve_path(path: str) -> str:
    """Resolve ``path`` for PyArrow: a URI for a remote store, otherwise an absolute local path."""
    local_path = re.sub(r"^file:(//)?", "", path)
    return path if "://" in local_path else str(Path(local_path).absolute())


def _list_archives(path: str) -> list[fs.FileInfo]:
    """List the file at ``path``, or all files under it that Spark does not treat as hidden."""
    filesystem, root = fs.FileSystem.from_uri(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]
    entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    visible_files = [
        entry
        for entry in entries
        if entry.is_file
        and not re.search(r"(^|/)[._]", posixpath.relpath(entry.path, root))
    ]
    return sorted(visible_files, key=lambda entry: entry.path)


def _is_header_predicate(predicate: datasource.Filter) -> bool:
    if isinstance(predicate, datasource.Not):
        return _is_header_predicate(predicate.child)
    is_supported = type(predicate) in (
        *_COMPARISONS,
        datasource.IsNull,
        datasource.IsNotNull,
    )
    return is_supported and predicate.attribute[0] in (
        *HEADER_COLUMNS,
        "content_length",
    )


def _evaluate_predicate(
    predicate: datasource.Filter, row: Mapping[str, object]
) -> bool | None:
    """Evaluate a pushed-down predicate using SQL's three-valued logic."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_predicate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, datasource.IsNull | datasource.IsNotNull):
        return (value is None) == isinstance(predicate, datasource.IsNull)
    if value is None:
        return None
    matches = _COMPARISONS[type(predicate)](value, predicate.value)
    is_unknown = (
        not matches and isinstance(predicate, datasource.In) and None in predicate.value
    )
    return None if is_unknown else matches


def _split_http_message(block: bytes, content_type: str | None) -> dict[str, bytes]:
    """Split an HTTP message into headers and raw body. Return any other block as the payload."""
    if not (content_type or "").lower().startswith("application/http"):
        return {"payload": block}
    header_end = (
        match.end() if (match := _HTTP_HEADER_END.search(block)) else len(block)
    )
    return {"http_head": block[:header_end], "payload": block[header_end:]}
