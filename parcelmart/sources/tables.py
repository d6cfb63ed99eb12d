"""Writing tables whole or not at all, and exposing them through the catalog.

A table version is written to a temporary folder next to its final place and
then renamed into place, so a reader never sees a half-written table and a
stopped job leaves nothing under a final name. Versions are named by the
caller (for a daily run, by its run stamp), which makes reruns idempotent: a
version that is already complete is reused rather than rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.session import new_run_token

SUCCESS_MARKER = "_SUCCESS"


class _FS:
    """Thin access to the Hadoop file system of a path (works for local, HDFS, object stores)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.path = jvm.org.apache.hadoop.fs.Path(path)
        self.fs = self.path.getFileSystem(self.conf)

    def p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self.p(path)))

    def mkdirs(self, path: str) -> None:
        self.fs.mkdirs(self.p(path))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self.fs.rename(self.p(src), self.p(dst)))

    def delete(self, path: str) -> None:
        self.fs.delete(self.p(path), True)

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.p(path))]

    def write_text(self, path: str, text: str) -> None:
        out = self.fs.create(self.p(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        stream = self.fs.open(self.p(path))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds a completely written table."""
    fs = _FS(spark, path)
    return fs.exists(f"{path}/{SUCCESS_MARKER}")


def write_whole(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                reuse_complete: bool = True) -> str:
    """Write ``df`` as Parquet at ``path``, all or nothing.

    The rows go to a temporary sibling folder first, which is renamed to
    ``path`` once complete. If ``path`` already holds a complete table and
    ``reuse_complete`` is set, nothing is written (a resumed run)."""
    spark = df.sparkSession
    fs = _FS(spark, path)
    if fs.exists(path):
        if reuse_complete and fs.exists(f"{path}/{SUCCESS_MARKER}"):
            return path
        raise FileExistsError(f"{path} exists and is not a complete table")
    parent, name = path.rstrip("/").rsplit("/", 1)
    tmp = f"{parent}/_tmp-{name}-{new_run_token()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(tmp)
    fs.mkdirs(parent)
    if not fs.rename(tmp, path):
        if fs.exists(f"{path}/{SUCCESS_MARKER}"):
            fs.delete(tmp)  # another attempt published the same version first
            return path
        raise OSError(f"could not publish {tmp} as {path}")
    return path


def replace_table(df: DataFrame, root: str, name: str, version: str,
                  partition_by: tuple[str, ...] = ()) -> str:
    """Full refresh: publish ``df`` as version ``version`` of table ``name`` under ``root``
    and make it the current version. Returns the version's path."""
    spark = df.sparkSession
    path = write_whole(df, f"{root}/{name}/{version}", partition_by=partition_by)
    set_current(spark, f"{root}/{name}", version)
    return path


POINTER_PREFIX = "_CURRENT-"


def set_current(spark: SparkSession, table_dir: str, version: str) -> str:
    """Point a table at one of its versions and return the pointer's name.

    Each switch adds a new pointer file named after the time of the switch
    (written under a temporary name, then renamed); readers follow the newest.
    Earlier pointers stay, so a switch never deletes or overwrites anything."""
    import time

    fs = _FS(spark, table_dir)
    name = f"{POINTER_PREFIX}{int(time.time() * 1000):015d}-{new_run_token()}"
    tmp = f"{table_dir}/_tmp{name}"
    fs.mkdirs(table_dir)
    fs.write_text(tmp, version)
    if not fs.rename(tmp, f"{table_dir}/{name}"):
        raise OSError(f"could not publish pointer {name} in {table_dir}")
    return name


def _pointers(fs: _FS, table_dir: str) -> list[str]:
    return sorted(n for n in fs.list_names(table_dir) if n.startswith(POINTER_PREFIX))


def has_current(spark: SparkSession, table_dir: str) -> bool:
    """Whether any version of a table was published."""
    return bool(_pointers(_FS(spark, table_dir), table_dir))


def was_current(spark: SparkSession, table_dir: str, version: str) -> bool:
    """Whether a version is or once was the published one."""
    fs = _FS(spark, table_dir)
    return any(fs.read_text(f"{table_dir}/{n}").strip() == version for n in reversed(_pointers(fs, table_dir)))


def current_pointer(spark: SparkSession, table_dir: str, name: str | None = None) -> tuple[str, str] | None:
    """Name and text of a table's newest pointer, or of the one with the given name."""
    fs = _FS(spark, table_dir)
    found = _pointers(fs, table_dir) if name is None else [name]
    return (found[-1], fs.read_text(f"{table_dir}/{found[-1]}").strip()) if found else None


def current_path(spark: SparkSession, root: str, name: str) -> str:
    """Path of the version the newest pointer of a table names."""
    table_dir = f"{root}/{name}".rstrip("/")
    fs = _FS(spark, table_dir)
    pointers = _pointers(fs, table_dir)
    if not pointers:
        raise FileNotFoundError(f"no published version in {table_dir}")
    return f"{table_dir}/{fs.read_text(f'{table_dir}/{pointers[-1]}').strip()}"


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the version of a table its newest pointer names."""
    return spark.read.parquet(current_path(spark, root, name))


def append_batch(df: DataFrame, table_dir: str, batch_id: str, column: str = "batch") -> str:
    """Append a batch as its own partition folder ``<column>=<batch_id>``.

    Existing batches are never rewritten, and appending the same batch id again
    is a no-op, so a rerun cannot count a batch twice."""
    return write_whole(df, f"{table_dir}/{column}={batch_id}")


def register_table(spark: SparkSession, qualified_name: str, path: str,
                   comment: str | None = None, partitioned: bool = False) -> None:
    """Expose a Parquet folder as an external catalog table.

    An unpartitioned table is switched to the new folder in one metadata change.
    A partitioned one is re-created over the new folder (dropping an external
    table removes only its catalog entry, never files) and its partitions are
    registered from the folder layout."""
    quoted = ".".join(f"`{p}`" for p in qualified_name.split("."))
    exists = spark.catalog.tableExists(qualified_name)
    if exists and not partitioned:
        spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {quoted}")
    else:
        if exists:
            spark.sql(f"DROP TABLE {quoted}")
        spark.sql(f"CREATE TABLE {quoted} USING parquet LOCATION '{path}'")
        if partitioned:
            spark.sql(f"ALTER TABLE {quoted} RECOVER PARTITIONS")
    if comment:
        escaped = comment.replace("'", "\\'")
        spark.sql(f"COMMENT ON TABLE {quoted} IS '{escaped}'")


def _data_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, length and modification time of each file of an input."""
    fs, files = _FS(spark, path), []
    for st in fs.fs.globStatus(fs.p(path)) or []:
        if st.isDirectory():
            it = fs.fs.listFiles(st.getPath(), True)
            while it.hasNext():
                f = it.next()
                files.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
        else:
            files.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return sorted(files)


def path_id(*paths: str) -> str:
    """A short name for input paths, whatever they hold at the moment."""
    import hashlib

    return hashlib.sha1("\n".join(paths).encode()).hexdigest()[:16]


def extract_id(df: DataFrame) -> str:
    """A short name for the rows of a delivered extract, in any order.

    Unlike ``fingerprint`` it depends neither on this library's version nor on file names, so an
    extract that was loaded once is recognised for good, and a corrected one never passes for it."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in df.columns])  # a hash passes over nulls
    hashes = [F.xxhash64(*extra, *df.columns, nulls).cast("decimal(38,0)") for extra in ((), (F.lit(1),))]
    found = df.agg(F.count(F.lit(1)), *[F.sum(h) for h in hashes]).first()
    return path_id(*map(str, found))


def fingerprint(spark: SparkSession, paths: list[str], *extra: str) -> str:
    """A short, stable name for the current contents of some input paths.

    Built from each data file's path, length and modification time, so a
    rerun over unchanged inputs maps to the same table versions."""
    import hashlib

    digest = hashlib.sha1()
    for path in paths:
        for item in _data_files(spark, path):
            digest.update(repr(item).encode())
    for e in extra:
        digest.update(e.encode())
    digest.update(_code_digest().encode())
    return digest.hexdigest()[:16]


_CODE_DIGEST: list[str] = []


def _code_digest() -> str:
    """Digest of this library's own source, so a new release never reuses tables an
    older one wrote under the same inputs."""
    if not _CODE_DIGEST:
        import hashlib
        from pathlib import Path

        digest = hashlib.sha1()
        package = Path(__file__).resolve().parent.parent
        for path in sorted(package.rglob("*.py")) + sorted(package.rglob("*.sql")):
            digest.update(path.relative_to(package).as_posix().encode())
            digest.update(path.read_bytes())
        _CODE_DIGEST.append(digest.hexdigest()[:12])
    return _CODE_DIGEST[0]
