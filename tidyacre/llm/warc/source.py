"""The `warc` data source.

The reader splits files into byte ranges, evaluates pushed-down predicates on each record's headers,
and decodes a payload only if the record matches and the `payload` column is selected. The writer
emits one gzip member per record. A sidecar index of record offsets makes each file splittable, and
a manifest lists the files of successful tasks, so task retries add no duplicate records.

Spark 4.1 caches one set of pushed predicates per loaded Python source and applies it to every
later query on that DataFrame. Use `read_warc`, whose result is safe to reuse, or reload the source
for each query.

Files are accessed through `pyarrow.fs`: a mounted directory, HDFS, S3 or Google Cloud Storage.
"""

from __future__ import annotations

import io
import json
import operator
import posixpath
import re
import uuid
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidyacre.llm.warc.records import COLUMN_TYPES, Record, format_record, read_records
from tidyacre.llm.warc.streams import gzip_member, open_range
from tidyacre.sources.files import Files

MANIFEST = "_manifest.json"
INDEX_SUFFIX = ".offsets"
BATCH_BYTES, BATCH_ROWS = 8 * 2**20, 4096

_ARCHIVE_NAME = re.compile(r"[^_.].*\.(warc|wat|wet)(\.gz)?")
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, choices: value in choices,
}


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMN_TYPES),
    where: Column | str = "true",
    **options: int,
) -> DataFrame:
    """Read an archive file or directory, filtered by `where`, a predicate on `columns`.

    Omit `payload` from `columns` to read headers only. A corrupt file fails the read with an error
    naming the file; a directory with no archives gives an empty DataFrame. The `partition_bytes`
    option sets the target input size per task and defaults to `spark.sql.files.maxPartitionBytes`.
    A file without an index is read by a single task.
    """
    _register_data_source(spark)
    defaults = {
        "partition_bytes": spark._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes()
    }
    schema = ", ".join(f"{column} {COLUMN_TYPES[column]}" for column in columns)
    reader = (
        spark.read.format(WarcSource.name())
        .schema(schema)
        .options(**defaults | options)
    )
    # The non-deterministic filter acts as a pushdown barrier, so only `where` is pushed down.
    return (
        reader.load(Files(spark).uri(path))
        .where(where)
        .where(spark_partition_id() >= 0)
    )


def write_warc(records: DataFrame, path: str, **options: int) -> None:
    """Write rows with a subset of the reader's columns to a new archive directory.

    Never overwrites existing data. The options are `file_bytes` (the size at which a task rolls
    over to a new file), `split_bytes` (the interval between indexed record offsets) and `level`
    (the gzip compression level).
    """
    spark = records.sparkSession
    _register_data_source(spark)
    writer = records.write.format(WarcSource.name()).mode("append").options(**options)
    writer.save(Files(spark).uri(path))


def _register_data_source(spark: SparkSession) -> None:
    """Register the source and enable predicate pushdown, without which Spark refuses to run it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in COLUMN_TYPES.items())

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


class FileRange(NamedTuple):
    """A byte range of a file. The reader rounds both ends up to an indexed record boundary."""

    path: str
    start: int
    end: int
    file_size: int


class WarcReader(datasource.DataSourceReader):
    def __init__(self, schema: StructType, options: Mapping[str, str]) -> None:
        self._schema, self._uri = schema, options["path"]
        self._partition_bytes = int(options.get("partition_bytes", 128 * 2**20))
        self._tests: list[Callable[[Record], bool | None]] = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        predicates = [_compile_header_predicate(condition) for condition in filters]
        self._tests = [predicate for predicate in predicates if predicate]
        return [
            condition
            for condition, predicate in zip(filters, predicates)
            if not predicate
        ]

    def partitions(self) -> list[datasource.InputPartition]:
        """Bin-pack splits of indexed files and whole unindexed files into input partitions."""
        bins, free_bytes = [[]], self._partition_bytes
        for path, size, has_index in self._list_files():
            split_size = self._partition_bytes if has_index else max(size, 1)
            for start in range(0, size, split_size):
                end = min(start + split_size, size)
                if bins[-1] and end - start > free_bytes:
                    bins.append([])
                    free_bytes = self._partition_bytes
                bins[-1].append(FileRange(path, start, end, size))
                free_bytes -= end - start
        return [datasource.InputPartition(file_ranges) for file_ranges in bins]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        payload_bytes = 0
        for record in chain.from_iterable(map(self._read_range, partition.value)):
            rows.append(record)
            payload_bytes += len(record.get("payload", b""))
            if payload_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, payload_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _list_files(self) -> list[tuple[str, int, bool]]:
        """Return `(path, size, has_index)` for each archive file."""
        filesystem, root = _file_system(self._uri)
        if (info := filesystem.get_file_info(root)).is_file:
            return [
                (root, info.size, filesystem.get_file_info(root + INDEX_SUFFIX).is_file)
            ]
        if filesystem.get_file_info(f"{root}/{MANIFEST}").is_file:
            sizes = _read_json(filesystem, f"{root}/{MANIFEST}")
            return [(f"{root}/{name}", size, True) for name, size in sizes.items()]
        files = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        if any(info.path.endswith(INDEX_SUFFIX) for info in files):
            raise FileNotFoundError(
                f"{root} has no manifest; it is not one finished archive"
            )
        archives = (info for info in files if _ARCHIVE_NAME.fullmatch(info.base_name))
        return sorted(
            (info.path, info.size, False) for info in archives if info.is_file
        )

    def _read_range(self, file_range: FileRange) -> Iterator[Record]:
        filesystem, _ = _file_system(self._uri)
        bounds = (file_range.start, file_range.end)
        if bounds != (0, file_range.file_size):
            offsets = [
                *_read_json(filesystem, file_range.path + INDEX_SUFFIX),
                file_range.file_size,
            ]
            bounds = [
                min(offset for offset in offsets if offset >= bound) for bound in bounds
            ]

        def matches_filters(record: Record) -> bool:
            record["file"] = file_range.path
            return all(predicate(record) for predicate in self._tests)

        with io.BufferedReader(
            filesystem.open_input_file(file_range.path), 2**20
        ) as file:
            try:
                stream = open_range(file, *bounds)
                yield from read_records(
                    stream, matches_filters, "payload" in self._schema.names
                )
            except (EOFError, ValueError, zlib.error) as error:
                raise ValueError(f"{file_range.path} is damaged: {error}") from error


class WrittenFiles(datasource.WriterCommitMessage):
    def __init__(self, sizes: dict[str, int]) -> None:
        self.sizes = sizes


class WarcWriter(datasource.DataSourceArrowWriter):
    def __init__(self, options: Mapping[str, str]) -> None:
        self._uri = options["path"]
        self._file_bytes = int(options.get("file_bytes", 2**30))
        self._split_bytes = int(options.get("split_bytes", 2**20))
        self._level = int(options.get("level", 3))
        filesystem, root = _file_system(self._uri)
        if filesystem.get_file_info(f"{root}/{MANIFEST}").is_file:
            raise FileExistsError(f"{root} already holds an archive")
        filesystem.create_dir(root)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        filesystem, root = _file_system(self._uri)
        records = (
            format_record(row) for batch in iterator for row in batch.to_pylist()
        )
        sizes = {}
        for first_record in records:
            path = f"{root}/{uuid.uuid4().hex}.warc.gz"
            offsets = [0]
            size = 0
            with filesystem.open_output_stream(
                path, compression=None, buffer_size=2**20
            ) as file:
                for record in chain([first_record], records):
                    size += file.write(gzip_member(record, self._level))
                    if size >= self._file_bytes:
                        break
                    if size - offsets[-1] >= self._split_bytes:
                        offsets.append(size)
            _write_json(filesystem, path + INDEX_SUFFIX, offsets)
            sizes[posixpath.basename(path)] = size
        return WrittenFiles(sizes)

    def commit(self, messages: list[WrittenFiles]) -> None:
        filesystem, root = _file_system(self._uri)
        sizes = {
            name: size for message in messages for name, size in message.sizes.items()
        }
        _write_json(filesystem, f"{root}/{MANIFEST}", sizes)


def _compile_header_predicate(
    condition: datasource.Filter,
) -> Callable[[Record], bool | None] | None:
    """Compile a filter with SQL null semantics, or return None if it cannot be pushed down."""
    if isinstance(condition, datasource.Not):
        predicate = _compile_header_predicate(condition.child)
        return predicate and (
            lambda record: None if (result := predicate(record)) is None else not result
        )
    column = condition.attribute[0]
    filter_type = type(condition)
    if column in ("payload", "headers"):
        return None
    if filter_type in (datasource.IsNull, datasource.IsNotNull):
        return lambda record: (record.get(column) is None) == (
            filter_type is datasource.IsNull
        )
    if filter_type is datasource.EqualNullSafe:
        return lambda record: record.get(column) == condition.value
    if filter_type not in _COMPARISONS or (
        filter_type is datasource.In and None in condition.value
    ):
        return None
    compare = _COMPARISONS[filter_type]
    literal = condition.value
    return lambda record: (
        None if record.get(column) is None else compare(record[column], literal)
    )


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri).rstrip("/"))


def _read_json(filesystem: fs.FileSystem, path: str):
    with filesystem.open_input_stream(path) as file:
        return json.loads(file.read())


def _write_json(filesystem: fs.FileSystem, path: str, value: object) -> None:
    with filesystem.open_output_stream(path) as file:
        file.write(json.dumps(value).encode())
