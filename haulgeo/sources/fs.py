"""Thin access to the Hadoop FileSystem the session already uses (HDFS, object stores, local).

Table publishing needs listing, existence checks, small marker files and deletes of
folders the library itself created; Spark's DataFrame API has no such calls, so they
go through the JVM's FileSystem client of the running session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        out = []
        for status in self._fs(path).listStatus(self._path(path)):
            if status.isDirectory():
                out.append(status.getPath().getName())
        return sorted(out)

    def list_files(self, path: str) -> list[tuple[str, int, int]]:
        """(name, length, modification time) of the plain files directly under ``path``."""
        if not self.exists(path):
            return []
        fs = self._fs(path)
        status = fs.getFileStatus(self._path(path))
        if not status.isDirectory():
            return [(status.getPath().toString(), int(status.getLen()), int(status.getModificationTime()))]
        out = []
        for st in fs.listStatus(self._path(path)):
            if not st.isDirectory():
                out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
        return sorted(out)

    def list_tree(self, path: str) -> list[tuple[str, int, int]]:
        """(name, length, modification time) of all files under ``path``, at any depth."""
        if not self.exists(path):
            return []
        files, out = self._fs(path).listFiles(self._path(path), True), []
        while files.hasNext():
            st = files.next()
            out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
        return sorted(out)

    def write_text(self, path: str, text: str) -> None:
        """Write a new small file, published by renaming a uniquely named sibling.

        Fails if ``path`` already exists: callers only ever write new files.
        """
        import uuid

        fs = self._fs(path)
        target = self._path(path)
        if fs.exists(target):
            raise FileExistsError(path)
        tmp = self._path(f"{path}.{uuid.uuid4().hex}.inprogress")
        stream = fs.create(tmp, False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        if not fs.rename(tmp, target):
            raise FileExistsError(path)

    def write_bytes(self, path: str, data: bytes) -> None:
        fs = self._fs(path)
        stream = fs.create(self._path(path), True)
        try:
            stream.write(bytearray(data))
        finally:
            stream.close()

    def read_text(self, path: str) -> str | None:
        if not self.exists(path):
            return None
        fs = self._fs(path)
        stream = fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def delete(self, path: str) -> None:
        """Delete a folder that the caller created itself in this run."""
        if self.exists(path):
            self._fs(path).delete(self._path(path), True)

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))
