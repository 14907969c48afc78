"""Write text files with paths of their own, where Spark's writers choose the names."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame

from honeyflow.session import exists


def write_text_files(lines: DataFrame, root: str, order: list[str]) -> int:
    """Write each ``file`` of ``lines`` to ``root/<file>``, its ``line`` values sorted by ``order``; return their number.

    ``root`` must not exist. Tasks write the files to a staging folder in it,
    one task per file; when all are complete, they are moved to their places,
    and the staging folder goes. A run that breaks off leaves no file that looks
    finished. Only the files' names pass through the driver.
    """
    spark = lines.sparkSession
    if exists(spark, root):
        raise FileExistsError(f"{root} already exists")
    staging = f"{root.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    (lines.repartition("file").sortWithinPartitions("file", *order).select("line", "file")
     .write.partitionBy("file").text(staging))
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(staging)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    written = fs.globStatus(hadoop.Path(f"{staging}/file=*/part-*"))
    for status in written:
        path = status.getPath()
        target = hadoop.Path(f"{root.rstrip('/')}/{unquote(path.getParent().getName().removeprefix('file='))}")
        fs.mkdirs(target.getParent())
        if not fs.rename(path, target):
            raise OSError(f"could not move {path} to {target}")
    fs.delete(folder, True)
    return len(written)


def full_path(spark, path: str) -> str:
    """``path`` as Spark's file metadata names it, with its store and without a slash at the end."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(where).toUri().toString().rstrip("/")
