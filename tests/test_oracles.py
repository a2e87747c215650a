"""Every job with a reference SQL statement, compared with DuckDB over the same tables: at sf0.01
and over the small table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tessera.plans import citations, events, ledger, patent_citations, patents, prose, routes, search, urls
from tests.compare import assert_same

CASES = {
    "citation_inversion": (citations.citation_inversion, citations.CITING_LISTS_SQL),
    "citation_counts": (citations.citation_counts, citations.CITED_COUNTS_SQL),
    "citation_histogram": (citations.citation_histogram, citations.CITATION_HISTOGRAM_SQL),
    "keyed_citation_sample": (citations.keyed_citation_sample, citations.KEYED_SAMPLE_SQL),
    "citation_edges_load": (citations.citation_edges_load, citations.CLEAN_EDGES_SQL),
    "top_cited_patents": (citations.top_cited_patents, citations.TOP_CITED_SQL),
    "suspicious_citations": (citations.suspicious_citations, citations.CITATION_ISSUES_SQL),
    "distinct_citing_per_cited": (citations.distinct_citing_per_cited_approx, citations.DISTINCT_CITING_SQL),
    "citation_hop_distance": (citations.citation_hop_distance, citations.HOP_DISTANCE_SQL),
    "patent_citation_measures": (patent_citations.patent_citation_measures, patent_citations.CITATION_MEASURES_SQL),
    "co_cited_patents": (citations.co_cited_patents, citations.CO_CITED_SQL),
    "next_search_queries": (search.next_search_queries, search.NEXT_QUERIES_SQL),
    "purchase_cohort_retention": (ledger.purchase_cohort_retention, ledger.COHORT_RETENTION_SQL),
    "patent_citation_profile": (patent_citations.patent_citation_profile, patent_citations.PROFILE_SQL),
    "top_assignees_by_citations": (patent_citations.top_assignees_by_citations, patent_citations.TOP_ASSIGNEES_SQL),
    "category_citation_flows": (patent_citations.category_citation_flows, patent_citations.CATEGORY_FLOWS_SQL),
    "citations_received_by_country": (patent_citations.citations_received_by_country,
                                      patent_citations.CITATIONS_RECEIVED_BY_COUNTRY_SQL),
    "cross_country_citation_matrix": (patent_citations.cross_country_citation_matrix, patent_citations.CROSS_COUNTRY_SQL),
    "citations_by_cited_and_citing_year": (patent_citations.citations_by_cited_and_citing_year, patent_citations.CITED_AND_CITING_YEARS_SQL),
    "citation_lag_distribution": (patent_citations.citation_lag_distribution, patent_citations.CITATION_LAG_SQL),
    "dangling_citations": (patent_citations.dangling_citations, patent_citations.DANGLING_SQL),
    "citations_by_grant_year": (patent_citations.citations_by_grant_year, patent_citations.CITATIONS_BY_GRANT_YEAR_SQL),
    "citations_made_vs_reported": (patent_citations.citations_made_vs_reported,
                                   patent_citations.CITATIONS_MADE_VS_REPORTED_SQL),
    "citations_received_vs_reported": (patent_citations.citations_received_vs_reported,
                                       patent_citations.CITATIONS_RECEIVED_VS_REPORTED_SQL),
    "events_per_hour": (events.events_per_hour, events.EVENTS_PER_HOUR_SQL),
    "events_upsert": (events.events_upsert, events.EVENTS_UPSERT_SQL),
    "event_time_audit": (events.event_time_audit, events.EVENT_TIME_AUDIT_SQL),
    "searches_per_hour": (search.searches_per_hour, search.SEARCHES_PER_HOUR_SQL),
    "search_log_load": (search.search_log_load, search.SEARCH_LOG_LOAD_SQL),
    "searches_per_user": (search.searches_per_user, search.SEARCHES_PER_USER_SQL),
    "search_sessions_per_user": (search.search_sessions_per_user, search.SEARCH_SESSIONS_SQL),
    "searches_per_user_histogram": (search.searches_per_user_histogram, search.SEARCHES_PER_USER_HISTOGRAM_SQL),
    "route_edges_sorted": (routes.route_edges_sorted, routes.ROUTE_EDGES_SORTED_SQL),
    "route_arrival_counts": (routes.route_arrival_counts, routes.ROUTE_ARRIVAL_COUNTS_SQL),
    "route_degree_histogram": (routes.route_degree_histogram, routes.ROUTE_DEGREE_HISTOGRAM_SQL),
    "ledger_tagged_read": (ledger.ledger_tagged_read, ledger.LEDGER_TAGGED_SQL),
    "ledger_join": (ledger.ledger_join, ledger.LEDGER_JOIN_SQL),
    "ledger_join_multi_source": (ledger.ledger_join_multi_source, ledger.LEDGER_MULTI_SQL),
    "bloom_filter_build": (ledger.bloom_filter_build, ledger.BLOOM_WORDS_SQL),
    "bloom_filter_merge": (ledger.bloom_filter_merge, ledger.BLOOM_WORDS_SQL),
    "bloom_filtered_ledger_join": (ledger.bloom_filtered_ledger_join, ledger.LEDGER_JOIN_SQL),
    "purchases_load": (ledger.purchases_load, ledger.PURCHASES_SQL),
    "account_statements": (ledger.account_statements, ledger.ACCOUNT_STATEMENTS_SQL),
    "relative_citation_impact": (patent_citations.relative_citation_impact, patent_citations.RELATIVE_IMPACT_SQL),
    "account_profile": (ledger.account_profile, ledger.ACCOUNT_PROFILE_SQL),
    "account_purchase_totals": (ledger.account_purchase_totals, ledger.ACCOUNT_TOTALS_SQL),
    "purchases_without_account": (ledger.purchases_without_account, ledger.PURCHASES_WITHOUT_ACCOUNT_SQL),
    "refund_totals_by_account": (ledger.refund_totals_by_account, ledger.REFUND_TOTALS_SQL),
    "refunds_without_order": (ledger.refunds_without_order, ledger.REFUNDS_WITHOUT_ORDER_SQL),
    "monthly_purchase_totals": (ledger.monthly_purchase_totals, ledger.MONTHLY_TOTALS_SQL),
    "patents_by_country_folders": (patents.patents_by_country_folders, patents.COUNTRY_FOLDERS_SQL),
    "patent_named_outputs": (patents.patent_named_outputs, patents.NAMED_OUTPUTS_SQL),
    "claims_by_technology_category": (patents.claims_by_technology_category, patents.CLAIMS_BY_CATEGORY_SQL),
    "patents_per_country_year": (patents.patents_per_country_year, patents.PATENTS_PER_COUNTRY_YEAR_SQL),
    "grant_lag_by_country": (patents.grant_lag_by_country, patents.GRANT_LAG_SQL),
    "patent_records_load": (patents.patent_records_load, patents.PATENT_RECORDS_SQL),
    "claims_max": (patents.claims_max, patents.CLAIMS_MAX_SQL),
    "patents_per_country": (patents.patents_per_country, patents.PATENTS_PER_COUNTRY_SQL),
    "distinct_assignees_per_country": (patents.distinct_assignees_per_country, patents.DISTINCT_ASSIGNEES_SQL),
    "grant_year_histogram_per_country": (patents.grant_year_histogram_per_country, patents.GRANT_YEAR_HISTOGRAM_SQL),
    "average_claims_by_country": (patents.average_claims_by_country, patents.AVERAGE_CLAIMS_SQL),
    "average_claims_by_country_partials": (patents.average_claims_by_country_partials,
                                           patents.AVERAGE_CLAIMS_PARTIALS_SQL),
    "average_claims_by_country_script": (patents.average_claims_by_country_script, patents.AVERAGE_CLAIMS_DIGITS_SQL),
    "claims_field_audit": (patents.claims_field_audit, patents.CLAIMS_AUDIT_SQL),
    "user_reduced_claim_averages": (patents.user_reduced_claim_averages, patents.AVERAGE_CLAIMS_DIGITS_SQL),
    "word_count": (prose.word_count, prose.WORD_COUNT_SQL),
    "user_mapped_tokens": (prose.user_mapped_tokens, prose.USER_TOKENS_SQL),
    "compact_prose_files": (prose.compact_prose_files, prose.COMPACTED_LINES_SQL),
    "url_log_key_value": (urls.url_log_key_value, urls.URL_LOG_KEY_VALUE_SQL),
    "url_hits": (urls.url_hits, urls.URL_HITS_SQL),
    "validated_url_hits": (urls.validated_url_hits, urls.VALIDATED_URL_HITS_SQL),
    "url_log_audit": (urls.url_log_audit, urls.URL_LOG_AUDIT_SQL),
    "url_hits_by_host": (urls.url_hits_by_host, urls.URL_HITS_BY_HOST_SQL),
    "url_hits_per_hour": (urls.url_hits_per_hour, urls.URL_HITS_PER_HOUR_SQL),
    "assignee_self_citation_share": (patent_citations.assignee_self_citation_share,
                                     patent_citations.SELF_CITATION_SHARE_SQL),
    "claims_by_country_and_category": (patents.claims_by_country_and_category, patents.CLAIMS_BY_COUNTRY_CATEGORY_SQL),
    "url_problems_per_hour": (urls.url_problems_per_hour, urls.URL_PROBLEMS_PER_HOUR_SQL),
    "citation_half_life_by_grant_year": (patent_citations.citation_half_life_by_grant_year,
                                         patent_citations.CITATION_HALF_LIFE_SQL),
    "purchases_per_account_histogram": (ledger.purchases_per_account_histogram,
                                        ledger.PURCHASES_PER_ACCOUNT_HISTOGRAM_SQL),
    "country_self_citation_share": (patent_citations.country_self_citation_share,
                                    patent_citations.COUNTRY_SELF_CITATION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_sf001(spark, sf01, duck01, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf01), duck01.execute(sql).df())


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_odd_rows(spark, odd, duck_odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), duck_odd.execute(sql).df())
