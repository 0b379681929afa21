"""Write, copy and read named files byte for byte on the executors.

Spark has no writer for named files, so tasks use PyArrow, which supports local, HDFS, S3, GCS and Azure paths. Files
are created atomically and never overwritten, so it is safe to retry a task or rerun an interrupted call.
"""

import shutil
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    substring_index,
    try_url_decode,
)

from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.paths import SharedPath

# Percent-encode characters that allow path traversal, hide a file from Spark or have special meaning to Hadoop.
_UNSAFE_CHARACTERS = {code: f"%{code:02X}" for code in [*range(32), *b"%/:\\"]}
_HIDDEN_PREFIX_ESCAPES = {code: f"%{code:02X}" for code in b"._"}
_COPY_BUFFER_BYTES = 8 << 20


def write_files(files: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to ``<folder>/<name>``, skipping existing files; return the number created."""
    content = coalesce(col("content").cast("binary"), lit(b""))
    return _create_missing_files(files.select("name", content.alias("content")), folder)


def copy_files(
    spark: SparkSession, source: str, folder: str, pattern: str = "*"
) -> int:
    """Like :func:`write_files`, but copy files of any size from the ``source`` glob whose names match ``pattern``."""
    unique_files = (
        _list_files(_scan(spark, source, pattern))
        .groupBy("name")
        .agg(F.min("uri").alias("uri"))
    )
    return _create_missing_files(
        unique_files.repartition(get_shuffle_partitions(spark), "name"), folder
    )


def list_file_names(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """List the ``name`` of each file in ``folder`` matching the glob ``pattern``; empty if the folder is missing."""
    return _list_files(_scan(spark, folder, pattern)).select("name")


def read_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read the ``name`` and ``content`` of each file listed by :func:`list_file_names`."""
    scan = _scan(spark, folder, pattern)
    non_empty = scan.select(
        _decode_file_name(col("_metadata.file_name")).alias("name"), "content"
    )
    # Spark lists empty files but returns no rows for them.
    empty = (
        _list_files(scan)
        .join(non_empty, "name", "left_anti")
        .select("name", lit(b"").alias("content"))
    )
    return non_empty.unionByName(empty)


def _scan(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    paths = [path] if SharedPath(spark, path).has_match() else []
    return spark.read.format("binaryFile").load(paths, pathGlobFilter=pattern)


def _list_files(scan: DataFrame) -> DataFrame:
    uris = scan.sparkSession.createDataFrame(
        pa.table({"uri": pa.array(scan.inputFiles(), pa.string())})
    )
    return uris.withColumn("name", _decode_file_name(substring_index("uri", "/", -1)))


def _decode_file_name(encoded_name: Column) -> Column:
    """Percent-decode a file name twice: once for the URI encoding and once for the stored name's encoding."""

    def percent_decode(text: Column) -> Column:
        return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)

    return percent_decode(percent_decode(encoded_name))


def _create_missing_files(files: DataFrame, folder: str) -> int:
    """Create the ``files`` that do not exist yet. Each row has a ``name`` and either ``content`` or a source ``uri``."""
    target_uri = quote(str(SharedPath(files.sparkSession, folder)), safe="/:@")

    def resolve_uri(uri: str) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(
            quote(uri.replace("s3a://", "s3://", 1), safe="/:@%")
        )

    def write_content(stream: pa.NativeFile, file: pa.StructScalar) -> None:
        if "content" in file:
            stream.write(file["content"].as_buffer())
            return
        fs, path = resolve_uri(file["uri"].as_py())
        with fs.open_input_stream(path, compression=None) as source_stream:
            shutil.copyfileobj(source_stream, stream, _COPY_BUFFER_BYTES)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, root), created_count = resolve_uri(target_uri), 0
        for file in (file for batch in batches for file in batch.to_struct_array()):
            name = file["name"].as_py().translate(_UNSAFE_CHARACTERS)
            path = f"{root}/{name[:1].translate(_HIDDEN_PREFIX_ESCAPES)}{name[1:]}"
            temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
            if fs.get_file_info(path).type == FileType.NotFound:
                fs.create_dir(root)
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    write_content(stream, file)
                fs.move(temp_path, path)
                created_count += 1
        yield pa.record_batch({"created": [created_count]})

    return (
        files.mapInArrow(write_partition, "created long")
        .agg(F.sum("created"))
        .first()[0]
        or 0
    )
