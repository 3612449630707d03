"""Search-index writer: documents sent from executors in bounded requests.

The writer is a Spark Python data source.  Documents are rendered to JSON
in the JVM, arrive in Arrow batches, and each task sends them in requests of
at most ``batch_size`` documents.  A failed request fails the task (Spark
retries it); re-sending a document is harmless because its ``no`` field
identifies it.  The collection is checked once, on the driver, before any
task starts.

Two transports exist:

* ``http``: a Solr-style JSON update handler at ``<url>/update``, checked
  with ``<url>/admin/ping``;
* ``folder``: one file per request holding a JSON array, for archives and
  for runs without an index server.
"""

from __future__ import annotations

import os
import urllib.request
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, WriterCommitMessage)
from pyspark.sql.types import StructType

FORMAT = "kbflow_search_index"
#: Documents that carry this field replace one of the same id only if their version is not smaller.
#: The index compares versions (in Solr: DocBasedVersionConstraintsProcessorFactory with
#: ``versionField`` and ``ignoreOldUpdates``), so senders need not remember what they sent.
VERSION_FIELD = "version"
INDEX_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


@dataclass
class IndexCommit(WriterCommitMessage):
    """What one task sent: the number of requests and of documents."""

    requests: int
    documents: int


class HttpTransport:
    """Posts JSON arrays to a Solr-style update handler, retrying connection errors."""

    def __init__(self, url: str, timeout_s: float = 60.0, retries: int = 3):
        self.url = url.rstrip("/")
        self.timeout_s = timeout_s
        self.retries = retries

    def ping(self) -> None:
        with urllib.request.urlopen(f"{self.url}/admin/ping", timeout=self.timeout_s) as resp:
            if resp.status >= 300:
                raise RuntimeError(f"search collection unreachable: HTTP {resp.status}")

    def send(self, body: bytes, request_name: str) -> None:
        last = None
        for _ in range(self.retries):
            try:
                req = urllib.request.Request(f"{self.url}/update", data=body, method="POST",
                                             headers={"Content-Type": "application/json"})
                with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                    if resp.status < 300:
                        return
                    last = RuntimeError(f"index request failed: HTTP {resp.status}")
            except OSError as err:
                last = err
        raise RuntimeError(f"index request {request_name} failed") from last


def _folder_filesystem(folder: str):
    """A pyarrow file system and path for a local path or a file-system URI."""
    from pyarrow import fs
    if folder.startswith("file:") and not folder.startswith("file://"):
        folder = "file://" + folder[len("file:"):]
    if "://" not in folder:
        return fs.LocalFileSystem(), os.path.abspath(folder)
    return fs.FileSystem.from_uri(folder)


class FolderTransport:
    """Writes each request as one JSON-array file.

    File names carry the request name plus a unique suffix, so a retried
    task adds files (documents arrive again, which the index tolerates) and
    never replaces one.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def ping(self) -> None:
        filesystem, path = _folder_filesystem(self.folder)
        filesystem.create_dir(path, recursive=True)

    def send(self, body: bytes, request_name: str) -> None:
        filesystem, path = _folder_filesystem(self.folder)
        unique = f"{request_name}-{uuid.uuid4().hex[:12]}"
        target = f"{path}/{unique}.json"
        partial = f"{path}/.{unique}.json.partial"
        with filesystem.open_output_stream(partial) as out:
            out.write(body)
        filesystem.move(partial, target)


def make_transport(options: dict[str, str]):
    """The transport named by ``options["transport"]`` (``http`` or ``folder``)."""
    kind = options.get("transport", "http")
    if kind == "http":
        return HttpTransport(options["url"], float(options.get("timeout_s", "60")),
                             int(options.get("retries", "3")))
    if kind == "folder":
        return FolderTransport(options["folder"])
    raise ValueError(f"unknown index transport {kind!r}")


def _send_batches(options: dict[str, str], batches: Iterator, name_prefix: str) -> IndexCommit:
    transport = make_transport(options)
    batch_size = int(options.get("batch_size", "1000"))
    pending: list[str] = []
    requests = documents = 0

    def flush():
        nonlocal requests, documents, pending
        body = ("[" + ",".join(pending) + "]").encode("utf-8")
        transport.send(body, f"{name_prefix}-{requests:06d}")
        requests += 1
        documents += len(pending)
        pending = []

    for batch in batches:
        for doc in batch.column(0).to_pylist():
            pending.append(doc)
            if len(pending) >= batch_size:
                flush()
    if pending:
        flush()
    return IndexCommit(requests, documents)


class _IndexWriter(DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]):
        self.options = dict(options)
        make_transport(self.options).ping()

    def write(self, iterator) -> IndexCommit:
        from pyspark import TaskContext
        ctx = TaskContext.get()
        prefix = f"{self.options.get('run', 'run')}-part{ctx.partitionId():05d}"
        return _send_batches(self.options, iterator, prefix)


class SearchIndexSource(DataSource):
    """``df.write.format("kbflow_search_index")`` over a one-column frame of JSON documents."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "doc string"

    def writer(self, schema: StructType, overwrite: bool) -> _IndexWriter:
        return _IndexWriter(self.options)


def register(spark) -> None:
    """Register the index data source with the session and ship the package to workers."""
    from kbflow.session import ship_package
    ship_package(spark)
    spark.dataSource.register(SearchIndexSource)


def documents_as_json(documents: DataFrame) -> DataFrame:
    """One JSON document per row; timestamps as ISO-8601 UTC, NULL fields left out."""
    return documents.select(F.to_json(F.struct(*[F.col(c) for c in documents.columns]),
                                      {"timestampFormat": INDEX_TIMESTAMP_FORMAT, "timeZone": "UTC",
                                       "ignoreNullFields": "true"}).alias("doc"))


def send_documents(documents: DataFrame, options: dict[str, str], batch_size: int = 1000,
                   writers: int | None = None) -> None:
    """Send every document to the index in requests of at most ``batch_size``.

    ``writers`` spreads the documents round-robin over that many tasks
    first, so no single writer carries a skewed partition.
    """
    register(documents.sparkSession)
    docs = documents_as_json(documents)
    if writers:
        docs = docs.repartition(writers)
    (docs.write.format(FORMAT).options(**options).option("batch_size", str(batch_size))
     .mode("append").save())
