"""Database tables read over JDBC in parallel shards.

Spark's JDBC reader opens one connection per partition.  Shards are SQL
predicates, one partition each; ``max_connections`` caps how many run at
once by coalescing the partitions, which does not shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from kbflow.operators.shards import HEX_DIGITS, hex_prefixes


@dataclass
class JdbcTable:
    """Where a database table lives and how to talk to it."""

    url: str
    table: str
    driver: str | None = None
    user: str | None = None
    password: str | None = None
    fetch_size: int = 1000
    query_timeout_s: int = 7200
    max_connections: int = 10
    options: dict[str, str] = field(default_factory=dict)

    def properties(self) -> dict[str, str]:
        props = {"fetchsize": str(self.fetch_size), "queryTimeout": str(self.query_timeout_s),
                 **self.options}
        if self.driver:
            props["driver"] = self.driver
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        return props


def _bounded(df: DataFrame, max_connections: int) -> DataFrame:
    if df.rdd.getNumPartitions() > max_connections:
        return df.coalesce(max_connections)
    return df


def conditional_query(table: str, condition: str | None = None) -> str:
    """``SELECT * FROM table`` with the condition appended as written, if any."""
    sql = f"SELECT * FROM {table}"
    if condition and condition.strip():
        sql += f" WHERE {condition}"
    return sql


def conditional_scan(spark: SparkSession, source: JdbcTable, condition: str | None = None,
                     query: str | None = None) -> DataFrame:
    """All columns of the table, filtered by an optional SQL condition; one split.

    ``query`` is run as written instead, for example a join or an aggregate
    in the database's own SQL.
    """
    if query and condition:
        raise ValueError("give a condition on the table or a whole query, not both")
    return (spark.read.format("jdbc").option("url", source.url)
            .option("query", query or conditional_query(source.table, condition))
            .options(**source.properties()).load())


def quote_literal(value) -> str:
    """A SQL literal: numbers as they are, anything else as text with quotes doubled."""
    if isinstance(value, (int, float, Decimal)):
        return str(value)
    return "'" + str(value).replace("'", "''") + "'"


def like_prefix(key: str, prefix: str, escape: str = "!") -> str:
    """Case-sensitive literal prefix test: ``_`` and ``%`` are escaped."""
    escaped = prefix.replace(escape, escape * 2).replace("_", escape + "_").replace("%", escape + "%")
    return f"{key} LIKE {quote_literal(escaped + '%')} ESCAPE {quote_literal(escape)}"


def prefix_shard_predicates(key: str = "id", digits: int = 2, include_remainder: bool = True) -> list[str]:
    """One predicate per lower-case hex prefix, plus one for all other keys.

    The remainder predicate covers NULL keys and keys whose first characters
    are not all lower-case hex, so the shards are disjoint and complete on a
    database with case-sensitive string comparison.
    """
    preds = [f"{key} LIKE {quote_literal(p + '%')}" for p in hex_prefixes(digits)]
    if include_remainder:
        digit_set = ", ".join(quote_literal(d) for d in HEX_DIGITS)
        hexes = " AND ".join(f"SUBSTR({key}, {i + 1}, 1) IN ({digit_set})" for i in range(digits))
        preds.append(f"({key} IS NULL OR NOT ({hexes}))")
    return preds


def prefix_scan(spark: SparkSession, source: JdbcTable, key: str = "id", digits: int = 2,
                include_remainder: bool = True) -> DataFrame:
    """The whole table read as 16^digits prefix shards (plus a remainder shard)."""
    df = spark.read.jdbc(source.url, source.table,
                         predicates=prefix_shard_predicates(key, digits, include_remainder),
                         properties=source.properties())
    return _bounded(df, source.max_connections)


def parallel_scan(spark: SparkSession, source: JdbcTable, column: str, lower: int, upper: int,
                  splits: int = 10) -> DataFrame:
    """The whole table in ``splits`` ranges of a numeric column."""
    df = spark.read.jdbc(source.url, source.table, column=column, lowerBound=lower,
                         upperBound=upper, numPartitions=splits, properties=source.properties())
    return _bounded(df, source.max_connections)


def page_bounds_query(table: str, key: str, pages: int) -> str:
    """SQL for number and first key of every page but the first, by ``ntile`` over the order of non-NULL keys."""
    return (f"SELECT page, MIN({key}) AS first_key FROM (SELECT {key}, NTILE({pages}) OVER "
            f"(ORDER BY {key}) AS page FROM {table} WHERE {key} IS NOT NULL) t GROUP BY page HAVING page > 1")


def page_predicates(key: str, first_keys: list) -> list[str]:
    """Key-range predicates between consecutive page boundaries.

    ``first_keys`` come in page order, which is the database's order of keys;
    Python may sort them differently.  The first page also takes rows without a key.
    """
    preds = []
    lower = None
    for b in [*first_keys, None]:
        parts = []
        if lower is not None:
            parts.append(f"{key} >= {quote_literal(lower)}")
        if b is not None:
            parts.append(f"{key} < {quote_literal(b)}")
        page = " AND ".join(parts) if parts else "1 = 1"
        preds.append(f"({page} OR {key} IS NULL)" if lower is None and parts else page)
        lower = b
    return preds


def balanced_page_scan(spark: SparkSession, source: JdbcTable, key: str, pages: int) -> DataFrame:
    """The table in ``pages`` near-equal key ranges, one read per page.

    The database computes the page boundaries (pages - 1 keys reach the
    driver), then each page is its own partition and connection.
    """
    bounds = (spark.read.format("jdbc").option("url", source.url)
              .option("query", page_bounds_query(source.table, key, pages))
              .options(**source.properties()).load().collect())
    preds = page_predicates(key, [first for _, first in sorted(bounds, key=lambda row: int(row[0]))])
    df = spark.read.jdbc(source.url, source.table, predicates=preds, properties=source.properties())
    return _bounded(df, source.max_connections)


def prefix_fetch(spark: SparkSession, source: JdbcTable, prefixes: list[str], key: str = "id") -> DataFrame:
    """Rows whose key starts with any of ``prefixes``; one query (and partition) per prefix."""
    preds = [like_prefix(key, p) for p in prefixes] or ["1 = 0"]
    df = spark.read.jdbc(source.url, source.table, predicates=preds, properties=source.properties())
    return _bounded(df, source.max_connections)
