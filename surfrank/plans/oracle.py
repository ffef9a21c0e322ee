"""Result SQL of the queries whose result SQL can state, by query name.

Each statement is a constant beside its query's code; this module only
gathers them.  The statements run in DuckDB over the tables registered as
views under their names.  Queries that are approximate, random, or whose
text output depends on an element order that SQL does not fix have none.
"""

from __future__ import annotations
from surfrank.plans import crawl_edges as CE
from surfrank.plans import crawl_feed as CF
from surfrank.plans import saved_state as SS
from surfrank.plans import streams as ST

ORACLE_SQL: dict[str, str] = {
    "graph_summary": CE.GRAPH_SUMMARY_SQL,
    "in_degree": CE.IN_DEGREE_SQL,
    "dangling_pages": CE.DANGLING_PAGES_SQL,
    "source_pages": CE.SOURCE_PAGES_SQL,
    "repeated_links": CE.REPEATED_LINKS_SQL,
    "heavy_hitter_targets": CE.HEAVY_HITTER_TARGETS_SQL,
    "from_edges": CE.FROM_EDGES_SQL,
    "target_spelling_variants": CE.TARGET_SPELLING_VARIANTS_SQL,
    "host_link_matrix": CE.HOST_LINK_MATRIX_SQL,
    "rank_edges_keep": CE.RANK_EDGES_KEEP_SQL,
    "rank_edges_prune": CE.RANK_EDGES_PRUNE_SQL,
    "mode_comparison": CE.MODE_COMPARISON_SQL,
    "host_rank_totals": CE.HOST_RANK_TOTALS_SQL,
    "top_ranked_pages": CE.TOP_RANKED_PAGES_SQL,
    "rank_report_edges": CE.RANK_REPORT_EDGES_SQL,
    "prune_survivors": CE.PRUNE_SURVIVORS_SQL,
    "rank_convergence": CE.RANK_CONVERGENCE_SQL,
    "trust_ranks": CE.TRUST_RANKS_SQL,
    "link_triangles": CE.LINK_TRIANGLES_SQL,
    "hub_authority_scores": CE.HUB_AUTHORITY_SCORES_SQL,
    "anchor_search_index": CE.ANCHOR_SEARCH_INDEX_SQL,
    "parse_state_lines": SS.PARSE_STATE_LINES_SQL,
    "validate_state_lines": SS.VALIDATE_STATE_LINES_SQL,
    "linking_pages": SS.LINKING_PAGES_SQL,
    "contributions": SS.CONTRIBUTIONS_SQL,
    "sum_inbound": SS.SUM_INBOUND_SQL,
    "damp_inbound": SS.DAMP_INBOUND_SQL,
    "attach_ranks": SS.ATTACH_RANKS_SQL,
    "attach_links": SS.ATTACH_LINKS_SQL,
    "one_list_per_page": SS.ONE_LIST_PER_PAGE_SQL,
    "step_prune": SS.STEP_PRUNE_SQL,
    "state_summary": SS.STATE_SUMMARY_SQL,
    "format_ranks": SS.FORMAT_RANKS_SQL,
    "write_state_roundtrip": SS.WRITE_STATE_ROUNDTRIP_SQL,
    "iterate_state": SS.ITERATE_STATE_SQL,
    "resume_ranking": SS.RESUME_RANKING_SQL,
    "view_ranks": SS.VIEW_RANKS_SQL,
    "feed_snapshot_as_of": CF.FEED_SNAPSHOT_AS_OF_SQL,
    "feed_link_changes": CF.FEED_LINK_CHANGES_SQL,
    "link_history": CF.LINK_HISTORY_SQL,
    "rank_feed_current": CF.RANK_FEED_CURRENT_SQL,
    "crawl_queue": CF.CRAWL_QUEUE_SQL,
    "broken_links": CF.BROKEN_LINKS_SQL,
    "stream_feed_dedup": ST.STREAM_FEED_DEDUP_SQL,
    "stream_adjacency_upsert": ST.STREAM_ADJACENCY_UPSERT_SQL,
    "stream_build_graph": ST.STREAM_BUILD_GRAPH_SQL,
    "stream_host_outages": ST.STREAM_HOST_OUTAGES_SQL,
    "stream_in_degree": ST.STREAM_IN_DEGREE_SQL,
    "stream_links_per_hour": ST.STREAM_LINKS_PER_HOUR_SQL,
    "stream_edges_to_adjacency": ST.STREAM_EDGES_TO_ADJACENCY_SQL,
}
