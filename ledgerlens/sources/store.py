"""A folder of tables whose changes become visible together, in one step.

Plain Parquet folders cannot replace a table atomically or change two tables
together: an overwrite deletes old files before new ones are complete, and an
append shows its files one by one. A ``TableStore`` writes every change into a
new, not yet visible folder and then publishes a manifest naming the folders
of every table. The manifest is written under a temporary name and renamed to
the next sequence number in ``_manifests/``, which is one atomic step on HDFS
and local file systems and one object write on object stores. Readers use the
highest manifest, so they never see half of a change, and a failed run leaves
the previous state current.

One writer per store at a time: a second writer racing for the same sequence
number fails at the rename instead of overwriting.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SEQ_WIDTH = 20


class TableStore:
    """Tables below ``root``; each table is a list of data folders in the manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # Hadoop FileSystem access, the same layer Spark's own writers use.
    def _path(self, suffix: str = ""):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.root + suffix)

    def _fs(self):
        return self._path().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _sequences(self) -> list[str]:
        fs, folder = self._fs(), self._path("/_manifests")
        if not fs.exists(folder):
            return []
        return sorted(n for n in (s.getPath().getName() for s in fs.listStatus(folder)) if n.isdigit())

    def manifest(self, seqs: list[str] | None = None) -> dict[str, list[str]]:
        """Table name to data folders (relative to the root) of the current state.

        ``seqs`` is a listing of the commits to take the last one of.
        """
        seqs = self._sequences() if seqs is None else seqs
        if not seqs:
            return {}
        stream = self._fs().open(self._path(f"/_manifests/{seqs[-1]}"))
        try:
            jio = self.spark._jvm.java.io
            reader = jio.BufferedReader(jio.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return json.loads("\n".join(lines))["tables"]

    def has(self, name: str) -> bool:
        return name in self.manifest()

    def has_tag(self, name: str, tag: str) -> bool:
        """Whether a committed folder of table ``name`` was staged with ``tag``."""
        return any(f.startswith(f"{name}/{tag}-") for f in self.manifest().get(name, []))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The table's current rows; an empty frame of ``schema`` for an empty table."""
        folders = self.manifest().get(name)
        if folders is None:
            raise KeyError(f"{name} is not in the store {self.root}")
        if not folders:
            if schema is None:
                raise ValueError(f"{name} is empty; pass its schema")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        paths = [f"{self.root}/{f}" for f in folders]
        return reader.option("basePath", paths[0]).parquet(*paths) if len(paths) == 1 else reader.parquet(*paths)

    def stage(self, name: str, df: DataFrame, partition_by: list[str] | None = None, tag: str = "v") -> str:
        """Write ``df`` into a new folder of table ``name``; invisible until committed.

        ``tag`` starts the folder name, so a job can later tell whether a
        change it tagged (a stream's batch, say) was already committed.
        """
        folder = f"{name}/{tag}-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{folder}")
        return folder

    def commit(self, replace: dict[str, str | list[str]] | None = None, append: dict[str, str] | None = None) -> int:
        """Publish staged folders: replace a table's folders, or add a folder to them."""
        # One listing for both: a commit made after it takes this number, and this one fails.
        seqs = self._sequences()
        tables = {k: list(v) for k, v in self.manifest(seqs).items()}
        for name, folder in (replace or {}).items():
            tables[name] = [folder] if isinstance(folder, str) else list(folder)
        for name, folder in (append or {}).items():
            tables.setdefault(name, []).append(folder)
        seq = int(seqs[-1]) + 1 if seqs else 1
        fs = self._fs()
        tmp = self._path(f"/_manifests/.tmp-{uuid.uuid4().hex}")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(json.dumps({"sequence": seq, "tables": tables}).encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(tmp, self._path(f"/_manifests/{seq:0{_SEQ_WIDTH}d}")):
            fs.delete(tmp, False)
            raise RuntimeError(f"another writer committed to {self.root} concurrently")
        return seq

    def compact(self, name: str, files: int | None = None) -> str | None:
        """Rewrite a table made of many appended folders into one folder, in one commit.

        Streams and daily loads append a folder per batch; compacting keeps the
        number of folders and small files that readers list bounded. The rows
        are unchanged. Returns the new folder, or None when there was nothing
        to merge.
        """
        folders = self.manifest().get(name, [])
        if len(folders) <= 1:
            return None
        df = self.read(name)
        if files:
            df = df.repartition(files)
        folder = self.stage(name, df)
        self.commit(replace={name: folder})
        return folder

    def discard(self, folder: str) -> None:
        """Delete a staged folder of this run that was never committed."""
        if any(folder in folders for folders in self.manifest().values()):
            raise ValueError("refusing to delete a committed folder")
        self._fs().delete(self._path(f"/{folder}"), True)

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        folder = self.stage(name, df, partition_by)
        self.commit(replace={name: folder})
        return folder

    def append(self, name: str, df: DataFrame) -> str:
        folder = self.stage(name, df)
        self.commit(append={name: folder})
        return folder


def reset_tables(store: TableStore, tables: dict[str, T.StructType]) -> None:
    """Replace each named table with an empty table of its declared schema, in one commit."""
    spark = store.spark
    store.commit(replace={name: store.stage(name, spark.createDataFrame([], schema))
                          for name, schema in tables.items()})
