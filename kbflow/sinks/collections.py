"""Rebuilding a search collection beside the live one and switching over once it is complete."""

from __future__ import annotations

import json
import time
import urllib.request
from typing import Protocol
from urllib.parse import urlencode

from pyspark.sql import DataFrame, SparkSession

from kbflow.operators.exports import index_documents
from kbflow.sinks.files import put_in_place


class Collections(Protocol):
    """Where collections are made; ``options`` name one for :mod:`kbflow.sinks.search_index`."""

    def create(self) -> dict[str, str]:
        """Options of a new, empty collection."""

    def documents(self, options: dict[str, str]) -> int:
        """Number of different documents in a collection."""

    def make_live(self, options: dict[str, str]) -> None:
        """Let searches use this collection from now on; the one before it is kept."""


class FolderCollections:
    """Collections as folders of requests; the live one is at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def create(self) -> dict[str, str]:
        parent, slash, name = self.path.rpartition("/")
        return {"transport": "folder", "folder": f"{parent}{slash}_{name}-new-{time.time_ns()}"}

    def documents(self, options: dict[str, str]) -> int:
        docs = self.spark.read.schema("no string").option("multiLine", "true").json(options["folder"])
        return docs.distinct().count()

    def make_live(self, options: dict[str, str]) -> None:
        put_in_place(self.spark, options["folder"], self.path)


class SolrCollections:
    """Collections of a Solr cluster behind an alias that searches use."""

    def __init__(self, url: str, alias: str, timeout_s: float = 60.0, **settings: str):
        self.url, self.alias, self.timeout_s, self.settings = url.rstrip("/"), alias, timeout_s, settings

    def _get(self, path: str, **query: str) -> dict:
        with urllib.request.urlopen(f"{self.url}/{path}?{urlencode(query | {'wt': 'json'})}", timeout=self.timeout_s) as answer:
            return json.loads(answer.read())

    def create(self) -> dict[str, str]:
        name = f"{self.alias}-{time.time_ns()}"
        self._get("admin/collections", action="CREATE", name=name, **self.settings)
        return {"transport": "http", "url": f"{self.url}/{name}"}

    def documents(self, options: dict[str, str]) -> int:
        name = options["url"].rpartition("/")[2]
        self._get(f"{name}/update", commit="true")
        return int(self._get(f"{name}/select", q="*:*", rows="0")["response"]["numFound"])

    def make_live(self, options: dict[str, str]) -> None:
        self._get("admin/collections", action="CREATEALIAS", name=self.alias, collections=options["url"].rpartition("/")[2])


def rebuild_collection(documents: DataFrame, collections: Collections, batch_size: int = 1000) -> int:
    """Send all documents to a new collection and make it live if it holds every one; returns their number.

    A failed request or a missing document fails the job and leaves the live
    collection as it is.
    """
    options = collections.create()
    sent = index_documents(documents, options, batch_size)
    held = collections.documents(options)
    if held != sent:
        raise RuntimeError(f"the new collection holds {held} of {sent} documents; the live one was not replaced")
    collections.make_live(options)
    return sent
