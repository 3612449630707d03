import pytest

from kbflow.plans import catalogue, exports
from tests.oracle import assert_matches

CASES = [
    (catalogue.entry_search_documents, catalogue.ENTRY_SEARCH_DOCUMENTS_SQL),
    (catalogue.ext_collection_attributes, catalogue.EXT_COLLECTION_ATTRIBUTES_SQL),
    (catalogue.holdings_set_strings_job, catalogue.HOLDINGS_SET_STRINGS_SQL),
    (catalogue.holdings_enriched_search_documents, catalogue.HOLDINGS_ENRICHED_SEARCH_DOCUMENTS_SQL),
    (catalogue.holder_churn_job, catalogue.HOLDER_CHURN_SQL),
    (catalogue.peer_institutions_job, catalogue.PEER_INSTITUTIONS_SQL),
    (exports.collection_title_lists, exports.COLLECTION_TITLE_LISTS_SQL),
    (exports.collection_coverage_export, exports.COLLECTION_COVERAGE_SQL),
    (catalogue.prefix_shard_assignment, catalogue.PREFIX_SHARD_ASSIGNMENT_SQL),
    (catalogue.stale_holdings_strings_job, catalogue.STALE_HOLDINGS_STRINGS_SQL),
    (catalogue.prefix_shard_sizes, catalogue.PREFIX_SHARD_SIZES_SQL),
    (catalogue.balanced_page_scan, catalogue.BALANCED_PAGE_SCAN_SQL),
    (catalogue.query_fanout_fetch, catalogue.QUERY_FANOUT_FETCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_matches(job(spark, tables), tables, sql)


def test_index_receives_every_search_document(spark, sf001):
    assert_matches(exports.entry_table_to_search_index(spark, sf001), sf001,
                   catalogue.ENTRY_SEARCH_DOCUMENTS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_changed_documents_bring_the_index_up_to_date(spark, request, which):
    from kbflow.operators.holdings import with_recomputed_holdings
    from kbflow.operators.records import search_documents
    tables = request.getfixturevalue(which)
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    whole = lambda holdings: {r["no"]: r for r in search_documents(
        with_recomputed_holdings(read("kb_entries"), read(holdings))).collect()}
    old, new = whole("holdings"), whole("holdings_later")
    changed = {r["no"]: r for r in exports.changed_holdings_reindex(spark, tables).collect()}
    assert changed and old | changed == new
    assert all(old[i] != row for i, row in changed.items())


def test_a_query_sees_its_tables_only(spark, sf001):
    from kbflow.sources.tables import query_tables
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("holdings")
    assert query_tables(spark, sf001, "SELECT count(*) FROM holdings").first()[0] > 1
    assert spark.table("holdings").columns == ["x"]
    spark.catalog.dropTempView("holdings")


def test_peers_of_widely_held_entries(spark):
    """Made-up holdings: packages held by 600 institutions, more than one block of holders."""
    from kbflow.operators.peers import peer_institutions
    held = {i: {f"p{p}-{e}" for p in range(4) if i % (p + 1) == 0 for e in range(3)} | {f"own{i // 7}"} for i in range(600)}
    rows = [(e, i) for i, own in held.items() for e in own] + [("p0-0", None), ("p0-0", 5), (None, 5), ("alone", 999)]
    got = {(r["institution_id"], r["rank"]): (r["peer_id"], r["shared"], r["similarity"])
           for r in peer_institutions(spark.createDataFrame(rows, "entry_id string, institution_id bigint")).collect()}
    want = {}
    for i, own in held.items():
        alike = sorted((-len(own & other) / len(own | other), j, len(own & other)) for j, other in held.items() if j != i)
        want |= {(i, k + 1): (j, n, -s) for k, (s, j, n) in enumerate(alike[:10])}
    assert got == want
