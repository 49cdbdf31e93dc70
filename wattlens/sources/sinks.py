"""Writers: atomically replaced tables, CSV exports, nested JSON reports and small notes.

Nothing here deletes data. A replaced table is renamed aside (to
``<path>.__retired-<id>``) for the operator's retention policy to prune, and
notes are append-only files of which the newest counts.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame


def _jvm_fs(spark, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hadoop_path


def _swap_into_place(spark, staging: str, path: str) -> None:
    jvm, fs, target = _jvm_fs(spark, path)
    staged = jvm.org.apache.hadoop.fs.Path(staging)
    retired = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.__retired-{uuid.uuid4().hex}")
    had_old = fs.exists(target)
    if had_old and not fs.rename(target, retired):
        raise OSError(f"could not move the previous {path} aside")
    if not fs.rename(staged, target):
        if had_old:
            fs.rename(retired, target)
        raise OSError(f"could not move {staging} into place at {path}")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None, **options) -> str:
    """Write ``df`` to ``path`` so readers never see a half-written table.

    The data is written to a fresh sibling folder first; only when that write
    has succeeded is a previous table at ``path`` renamed aside and the new one
    renamed into place.
    """
    staging = f"{path.rstrip('/')}.__staging-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staging)
    _swap_into_place(df.sparkSession, staging, path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """CSV export with a header line, replaced atomically."""
    return write_table(df, path, fmt="csv", header="true")


def write_json_report(df: DataFrame, path: str) -> str:
    """JSON-lines report (nested structs and arrays kept), replaced atomically."""
    return write_table(df, path, fmt="json")


def path_exists(spark, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    _, fs, p = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark, path: str) -> bool:
    _, fs, p = _jvm_fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def table_version(spark, path: str) -> tuple[int, int, int]:
    """Files, bytes and latest change of a stored table; another version when rows were added."""
    _, fs, p = _jvm_fs(spark, path)
    if not fs.exists(p):
        return 0, 0, 0
    size = fs.getContentSummary(p)
    return int(size.getFileCount()), int(size.getLength()), max([int(fs.getFileStatus(p).getModificationTime()), *(int(s.getModificationTime()) for s in fs.listStatus(p))])


def _write_new_file(spark, path: str, text: str) -> None:
    _, fs, p = _jvm_fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_file(spark, path: str) -> str:
    jvm, fs, p = _jvm_fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        while True:
            line = reader.readLine()
            if line is None:
                break
            lines.append(line)
        return "\n".join(lines)
    finally:
        stream.close()


def write_text(spark, path: str, text: str) -> None:
    """Write a small text file: a new file beside ``path``, then renamed into place (an old one is kept aside)."""
    staging = f"{path}.__staging-{uuid.uuid4().hex}"
    _write_new_file(spark, staging, text)
    _swap_into_place(spark, staging, path)


def read_text(spark, path: str) -> str | None:
    """Contents of a small text file, or ``None`` when it does not exist."""
    if not path_exists(spark, path):
        return None
    return _read_file(spark, path)


def append_note(spark, folder: str, text: str) -> None:
    """Add a note to ``folder``; notes are never rewritten, the newest one counts."""
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex}.json"
    _write_new_file(spark, f"{folder.rstrip('/')}/{name}", text)


def latest_note(spark, folder: str) -> str | None:
    """The newest note in ``folder``, or ``None`` when there is none."""
    jvm, fs, p = _jvm_fs(spark, folder)
    if not fs.exists(p):
        return None
    names = sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if str(s.getPath().getName()).endswith(".json"))
    if not names:
        return None
    return _read_file(spark, f"{folder.rstrip('/')}/{names[-1]}")
