"""Executor-side I/O for per-event files, on file systems that PyArrow can access."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow import csv, fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILES_PER_BATCH = 256

Batches = Iterable[pa.RecordBatch]


def is_reachable(folder: str) -> bool:
    """Return whether PyArrow can access the folder at this fully qualified Hadoop path."""
    try:
        filesystem, path = _resolve_filesystem(folder)
        return filesystem.get_file_info(path).type == fs.FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def write_events(
    lines: Batches, folder: str, names: Sequence[str], draft: str, replaced: str
) -> Batches:
    """Write event files from sorted rows of ``place`` (event path), ``file`` (index into ``names``) and ``line``.

    The staging (``draft``) and backup (``replaced``) paths are relative to ``folder``. Both are made unique per task
    attempt, so a retry overwrites nothing.
    """
    (filesystem, root), attempt_id = _resolve_filesystem(folder), uuid.uuid4().hex
    draft = f"{root}/{draft}/{attempt_id}"
    replaced = f"{root}/{replaced}-{attempt_id}"
    filesystem.create_dir(draft)
    rows = (row for batch in lines for row in zip(*batch.to_pydict().values()))
    for event_path, event_rows in groupby(rows, itemgetter(0)):
        for file_index, file_rows in groupby(event_rows, itemgetter(1)):
            with filesystem.open_output_stream(
                f"{draft}/{names[file_index]}", compression=None, buffer_size=2**16
            ) as stream:
                for _, _, line in file_rows:
                    stream.write(f"{line}\n".encode())
        filesystem.create_dir(f"{root}/{event_path}")
        _move_to_backup(
            filesystem, f"{root}/{event_path}", names, f"{replaced}/{event_path}"
        )
        for name in names:
            filesystem.move(f"{draft}/{name}", f"{root}/{event_path}/{name}")
    return iter(())


def list_folders(parents: Batches, folder: str, keys: Sequence[str]) -> Batches:
    """Yield the partition paths (``place``) under ``parents``, descending one ``<key>=<value>`` level per key."""
    filesystem, root = _resolve_filesystem(folder)
    for batch in parents:
        paths = batch["place"].to_pylist()
        for key in keys:
            paths = [
                f"{path}/{entry.base_name}"
                for path in paths
                for entry in filesystem.get_file_info(fs.FileSelector(root + path))
                if entry.type == fs.FileType.Directory
                and entry.base_name.startswith(f"{key}=")
            ]
        yield pa.record_batch({"place": pa.array(paths, pa.string())})


def read_events(
    places: Batches, folder: str, name: str, columns: Sequence[str]
) -> Batches:
    """Read the CSV file ``name`` from each event folder as strings, skipping missing files.

    Each row also gets its event path (``place``) and 1-based row number (``number``).
    """
    filesystem, root = _resolve_filesystem(folder)
    options = (
        csv.ReadOptions(use_threads=False),
        csv.ParseOptions(newlines_in_values=True),
        csv.ConvertOptions(
            column_types=dict.fromkeys(columns, pa.string()),
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        ),
    )

    def read_tables() -> Iterator[pa.Table]:
        for event_path in (path for batch in places for path in batch["place"]):
            try:
                with filesystem.open_input_stream(
                    f"{root}{event_path}/{name}", compression=None
                ) as stream:
                    table = csv.read_csv(stream, *options)
            except FileNotFoundError:
                continue
            if table.column_names != list(columns):
                raise ValueError(
                    f"{folder}{event_path}/{name} has the columns {table.column_names}, not {list(columns)}"
                )
            row_numbers = pa.array(range(1, len(table) + 1), pa.int32())
            yield table.append_column(
                "place", pa.repeat(event_path, len(table))
            ).append_column("number", row_numbers)

    tables = read_tables()
    while table_batch := list(islice(tables, FILES_PER_BATCH)):
        yield from pa.concat_tables(table_batch).combine_chunks().to_batches()


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and path.

    Hadoop does not escape the path component, so only the scheme and authority are parsed as a URI.
    """
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    scheme, _, rest = folder.partition("://")
    authority, _, path = rest.partition("/")
    filesystem, root = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return filesystem, f"{root.rstrip('/')}/{path}"


def _move_to_backup(
    filesystem: fs.FileSystem, folder: str, names: Sequence[str], backup_dir: str
) -> None:
    """Move existing files to ``backup_dir``, including their Hadoop checksums, which would not match the new files."""
    paths = [
        f"{folder}/{file_name}"
        for name in names
        for file_name in (f".{name}.crc", name)
    ]
    for entry in filesystem.get_file_info(paths):
        if entry.type != fs.FileType.NotFound:
            filesystem.create_dir(backup_dir)
            filesystem.move(entry.path, f"{backup_dir}/{entry.base_name}")
