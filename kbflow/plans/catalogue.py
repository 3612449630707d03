"""Catalogue jobs: search documents, attribute parsing, holder sets, shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kbflow.operators.fetch import fetch_by_prefix
from kbflow.operators.holdings import (holder_churn, holdings_set_strings, stale_holdings_strings,
                                      with_recomputed_holdings)
from kbflow.operators.peers import peer_institutions
from kbflow.operators.records import entry_projection, ext_attributes, search_documents
from kbflow.operators.shards import assign_prefix_shards, balanced_pages, shard_sizes
from kbflow.schemas import ENTRY_COLUMNS
from kbflow.session import use_utc
from kbflow.sources.tables import read_table


def _entries_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kb_entries")


def entry_search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search document of every catalogue entry, under index field names."""
    use_utc(spark)
    return search_documents(_entries_table(spark, tables_dir))


def ext_collection_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collection type and vendor id parsed from each entry's attribute text."""
    return ext_attributes(_entries_table(spark, tables_dir))


def holdings_set_strings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entry's holders as sorted, space-joined institution and registry ids."""
    return holdings_set_strings(read_table(spark, tables_dir, "holdings"))


def holdings_enriched_search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search documents whose holder fields come from the holdings table."""
    use_utc(spark)
    entries = with_recomputed_holdings(_entries_table(spark, tables_dir),
                                       read_table(spark, tables_dir, "holdings"))
    return search_documents(entries)


def holder_churn_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries that each institution gained and lost since the earlier holdings snapshot."""
    return holder_churn(read_table(spark, tables_dir, "holdings"), read_table(spark, tables_dir, "holdings_later"))


def peer_institutions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten institutions whose holdings are most like each one's, as partners for lending and joint purchase."""
    return peer_institutions(read_table(spark, tables_dir, "holdings"))


def stale_holdings_strings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries whose stored holder strings disagree with the holdings table."""
    return stale_holdings_strings(_entries_table(spark, tables_dir),
                                  read_table(spark, tables_dir, "holdings"))


def prefix_shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry with its two-hex-digit key-prefix shard, or ``rest``."""
    return assign_prefix_shards(_entries_table(spark, tables_dir))


def prefix_shard_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries per key-prefix shard, to size database reads; empty shards show 0."""
    return shard_sizes(_entries_table(spark, tables_dir))


def balanced_page_scan(spark: SparkSession, tables_dir: str, pages: int = 16) -> DataFrame:
    """Every entry with its page among ``pages`` near-equal pages in key order."""
    return balanced_pages(_entries_table(spark, tables_dir), pages=pages)


def query_fanout_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each fetch request, every entry whose id starts with the requested prefix."""
    use_utc(spark)
    requests = read_table(spark, tables_dir, "fetch_requests").select("request_id", "id_prefix")
    entries = entry_projection(_entries_table(spark, tables_dir))
    matched = fetch_by_prefix(requests, entries)
    return matched.select("request_id", *[n for n, _ in ENTRY_COLUMNS])


# Reference SQL (DuckDB dialect) over the input tables registered as views
# under their names; the tests compare each job with its statement.

ENTRY_SEARCH_DOCUMENTS_SQL = r"""
SELECT 'kb' AS pa,
       regexp_extract(ext, 'kb\.coll_type=([^\r\n]*)', 1) AS ep,
       regexp_extract(ext, 'kb\.vendor_id=([^\r\n]*)', 1) AS eq,
       id AS no, work_id AS workId,
       date_trunc('second', created_date) AS cd, date_trunc('second', updated_date) AS ud,
       uid AS e9, coalesce(owner_institution, 0) AS x0, coalesce(source_institution, 0) AS eh,
       collection_uid AS de, status AS es, control_num AS oc, issn AS "in", eissn AS x2,
       isbn AS bn, title AS ta, publisher AS pb, url AS ef, author AS au, jkey AS ea,
       bkey AS ej, jsid AS eb, pubtype AS zp, coverage AS ec, coverageenum AS ed, note AS nt,
       coverage_note AS cv, location AS lo, isbns AS en, user_control_num AS u1,
       user_control_nums AS u2, ext AS eo, collection_name AS z7, provider_uid AS cs,
       provider_name AS z0, scrub_title AS ti, control_nums AS x1, matchws_executed AS er,
       issnl AS dn, content AS ct,
       coalesce(coverage_start, 0) AS e3, coalesce(coverage_end, 0) AS e4,
       coalesce(volume_start, 0) AS e5, coalesce(volume_end, 0) AS e6,
       coalesce(issue_start, 0) AS e7, coalesce(issue_end, 0) AS e8,
       open_flag AS ek, open_access AS ac, holdings_regid AS eg, holdings_instid AS li
FROM kb_entries
"""

EXT_COLLECTION_ATTRIBUTES_SQL = r"""
SELECT id,
       regexp_extract(ext, 'kb\.coll_type=([^\r\n]*)', 1) AS collection_type,
       regexp_extract(ext, 'kb\.vendor_id=([^\r\n]*)', 1) AS vendor_id
FROM kb_entries
"""

HOLDINGS_SET_STRINGS_SQL = r"""
SELECT entry_id,
       coalesce(string_agg(DISTINCT CAST(institution_id AS VARCHAR), ' '
                           ORDER BY CAST(institution_id AS VARCHAR)), '') AS holdings_instid,
       coalesce(string_agg(DISTINCT CAST(registry_id AS VARCHAR), ' '
                           ORDER BY CAST(registry_id AS VARCHAR)), '') AS holdings_regid
FROM holdings
GROUP BY entry_id
"""

HOLDINGS_ENRICHED_SEARCH_DOCUMENTS_SQL = r"""
WITH h AS (
  SELECT entry_id,
         string_agg(DISTINCT CAST(institution_id AS VARCHAR), ' '
                    ORDER BY CAST(institution_id AS VARCHAR)) AS inst,
         string_agg(DISTINCT CAST(registry_id AS VARCHAR), ' '
                    ORDER BY CAST(registry_id AS VARCHAR)) AS reg
  FROM holdings GROUP BY entry_id
)
SELECT 'kb' AS pa,
       regexp_extract(ext, 'kb\.coll_type=([^\r\n]*)', 1) AS ep,
       regexp_extract(ext, 'kb\.vendor_id=([^\r\n]*)', 1) AS eq,
       id AS no, work_id AS workId,
       date_trunc('second', created_date) AS cd, date_trunc('second', updated_date) AS ud,
       uid AS e9, coalesce(owner_institution, 0) AS x0, coalesce(source_institution, 0) AS eh,
       collection_uid AS de, status AS es, control_num AS oc, issn AS "in", eissn AS x2,
       isbn AS bn, title AS ta, publisher AS pb, url AS ef, author AS au, jkey AS ea,
       bkey AS ej, jsid AS eb, pubtype AS zp, coverage AS ec, coverageenum AS ed, note AS nt,
       coverage_note AS cv, location AS lo, isbns AS en, user_control_num AS u1,
       user_control_nums AS u2, ext AS eo, collection_name AS z7, provider_uid AS cs,
       provider_name AS z0, scrub_title AS ti, control_nums AS x1, matchws_executed AS er,
       issnl AS dn, content AS ct,
       coalesce(coverage_start, 0) AS e3, coalesce(coverage_end, 0) AS e4,
       coalesce(volume_start, 0) AS e5, coalesce(volume_end, 0) AS e6,
       coalesce(issue_start, 0) AS e7, coalesce(issue_end, 0) AS e8,
       open_flag AS ek, open_access AS ac,
       coalesce(h.reg, '') AS eg, coalesce(h.inst, '') AS li
FROM kb_entries e LEFT JOIN h ON h.entry_id = e.id
"""

PREFIX_SHARD_ASSIGNMENT_SQL = r"""
SELECT id,
       CASE WHEN regexp_full_match(substr(id, 1, 2), '[0-9a-f]{2}') THEN substr(id, 1, 2)
            ELSE 'rest' END AS shard
FROM kb_entries
"""

BALANCED_PAGE_SCAN_SQL = r"""
WITH ranked AS (
  SELECT id, row_number() OVER (ORDER BY id) - 1 AS k, count(*) OVER () AS n FROM kb_entries
), sized AS (
  SELECT id, k, n // 16 AS q, n % 16 AS r FROM ranked
)
SELECT id,
       CAST(CASE WHEN k < r * (q + 1) THEN k // (q + 1)
                 ELSE r + (k - r * (q + 1)) // q END AS INTEGER) AS page_no
FROM sized
"""

QUERY_FANOUT_FETCH_SQL = r"""
SELECT r.request_id, e.id, coalesce(e.optimistic_lock, 0) AS optimistic_lock,
       e.user_control_nums, e.work_id, e.created_date, e.updated_date, e.uid,
       coalesce(e.owner_institution, 0) AS owner_institution,
       coalesce(e.source_institution, 0) AS source_institution,
       e.collection_uid, e.status, e.control_num, e.issn, e.eissn, e.isbn, e.title,
       e.publisher, e.url, e.author, e.jkey, e.bkey, e.jsid, e.pubtype, e.coverage,
       e.coverageenum, e.note, e.coverage_note, e.location, e.isbns, e.user_control_num,
       e.ext, e.collection_name, e.provider_uid, e.provider_name, e.scrub_title,
       e.control_nums, e.matchws_executed, e.issnl, e.content,
       coalesce(e.coverage_start, 0) AS coverage_start, coalesce(e.coverage_end, 0) AS coverage_end,
       coalesce(e.volume_start, 0) AS volume_start, coalesce(e.volume_end, 0) AS volume_end,
       coalesce(e.issue_start, 0) AS issue_start, coalesce(e.issue_end, 0) AS issue_end,
       e.open_flag, e.open_access, e.holdings_regid, e.holdings_instid
FROM fetch_requests r JOIN kb_entries e ON starts_with(e.id, r.id_prefix)
"""

STALE_HOLDINGS_STRINGS_SQL = r"""
WITH h AS (
  SELECT entry_id,
         string_agg(DISTINCT CAST(institution_id AS VARCHAR), ' '
                    ORDER BY CAST(institution_id AS VARCHAR)) AS inst,
         string_agg(DISTINCT CAST(registry_id AS VARCHAR), ' '
                    ORDER BY CAST(registry_id AS VARCHAR)) AS reg
  FROM holdings GROUP BY entry_id
), j AS (
  SELECT e.id, e.holdings_instid, e.holdings_regid,
         coalesce(h.inst, '') AS rebuilt_instid, coalesce(h.reg, '') AS rebuilt_regid
  FROM kb_entries e LEFT JOIN h ON h.entry_id = e.id
)
SELECT id, holdings_instid AS stored_instid, rebuilt_instid,
       holdings_regid AS stored_regid, rebuilt_regid
FROM j
WHERE list_sort(list_distinct(list_filter(string_split(coalesce(holdings_instid, ''), ' '), lambda x: x <> '')))
      <> list_sort(list_distinct(list_filter(string_split(rebuilt_instid, ' '), lambda x: x <> '')))
   OR list_sort(list_distinct(list_filter(string_split(coalesce(holdings_regid, ''), ' '), lambda x: x <> '')))
      <> list_sort(list_distinct(list_filter(string_split(rebuilt_regid, ' '), lambda x: x <> '')))
"""

PREFIX_SHARD_SIZES_SQL = r"""
WITH shards AS (
  SELECT lpad(format('{:x}', i), 2, '0') AS shard FROM range(256) t(i) UNION ALL SELECT 'rest'
),
counts AS (
  SELECT CASE WHEN regexp_full_match(substr(id, 1, 2), '[0-9a-f]{2}') THEN substr(id, 1, 2)
              ELSE 'rest' END AS shard, count(*) AS n
  FROM kb_entries GROUP BY 1
)
SELECT s.shard, coalesce(c.n, 0) AS rows FROM shards s LEFT JOIN counts c USING (shard)
"""

HOLDER_CHURN_SQL = r"""
WITH old AS (SELECT DISTINCT institution_id, entry_id FROM holdings WHERE institution_id IS NOT NULL),
     new AS (SELECT DISTINCT institution_id, entry_id FROM holdings_later WHERE institution_id IS NOT NULL)
SELECT coalesce(o.institution_id, n.institution_id) AS institution_id,
       count(*) FILTER (o.entry_id IS NULL) AS gained, count(*) FILTER (n.entry_id IS NULL) AS lost,
       count(o.entry_id) AS held_before, count(n.entry_id) AS held_after
FROM old o FULL JOIN new n ON o.institution_id = n.institution_id AND o.entry_id = n.entry_id
GROUP BY 1
"""

PEER_INSTITUTIONS_SQL = """
WITH held AS (SELECT DISTINCT institution_id AS i, entry_id AS e FROM holdings WHERE institution_id IS NOT NULL),
sizes AS (SELECT i, count(*) AS n FROM held GROUP BY i),
pairs AS (SELECT a.i AS institution_id, b.i AS peer_id, count(*) AS shared
          FROM held a JOIN held b ON a.e = b.e AND a.i != b.i GROUP BY ALL),
alike AS (SELECT institution_id, peer_id, shared, shared / (x.n + y.n - shared) AS similarity
          FROM pairs JOIN sizes x ON x.i = institution_id JOIN sizes y ON y.i = peer_id)
SELECT *, row_number() OVER (PARTITION BY institution_id ORDER BY similarity DESC, peer_id) AS rank
FROM alike QUALIFY rank <= 10
"""
