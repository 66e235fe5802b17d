"""Each query with a SQL statement returns the same rows as DuckDB running
that statement over the same tables (smallest scale)."""

import math
import os

import duckdb
import pytest

from charweave.plans import books, maintenance, saved
from charweave.plans.sql.books import DISTINCT_CHARACTERS

TABLES = [
    "books", "text_lines", "name_entries", "mention_lines", "adjacency_lines", "rank_state_lines",
    "label_state_lines", "lineitem",
]

QUERIES = {
    "scan_paragraphs": books.scan_paragraphs,
    "scan_dictionary": books.scan_dictionary,
    "classify_names": books.classify_names,
    "alias_candidates": books.alias_candidates,
    "dictionary_report": books.dictionary_report,
    "tokenize": books.tokenize,
    "extract_mentions_job": books.extract_mentions_job,
    "match_full_names": books.match_full_names,
    "resolve_unique_aliases": books.resolve_unique_aliases,
    "resolve_ambiguous_aliases": books.resolve_ambiguous_aliases,
    "dropped_aliases": books.dropped_aliases,
    "book_mention_totals": books.book_mention_totals,
    "chapter_mentions": books.chapter_mentions,
    "daily_mentions": books.daily_mentions,
    "mention_density_by_book": books.mention_density_by_book,
    "mentions_round_trip": books.mentions_round_trip,
    "paragraph_pairs": books.paragraph_pairs,
    "graph_build_job": books.graph_build_job,
    "out_strength": books.out_strength,
    "pagerank_init": books.pagerank_init,
    "book_communities_job": books.book_communities_job,
    "label_history": books.label_history,
    "community_sizes": books.community_sizes,
    "adjacency_lists": books.adjacency_lists,
    "labelled_graph": books.labelled_graph,
    "mention_maps": books.mention_maps,
    "read_mention_lines": saved.read_mention_lines,
    "read_rank_state": saved.read_rank_state,
    "ranking_sink": saved.ranking_sink,
    "read_label_state": saved.read_label_state,
    "lpa_votes": saved.lpa_votes,
    "lpa_step": saved.lpa_step,
    "label_propagation_resume_job": saved.label_propagation_resume_job,
    "label_propagation_job": saved.label_propagation_job,
    "transpose_graph": saved.transpose_graph,
    "saved_graph_community_sizes": saved.saved_graph_community_sizes,
    "cooccurrence_job": saved.cooccurrence_job,
    "normalize_edges": saved.normalize_edges,
    "pairs_round_trip": saved.pairs_round_trip,
    "validate_adjacency_lines": saved.validate_adjacency_lines,
    "read_adjacency_lines": saved.read_adjacency_lines,
    "lpa_init": saved.lpa_init,
    "quarantine_text_lines": maintenance.quarantine_text_lines,
    "late_lines": maintenance.late_lines,
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 12)
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) - v.utcoffset()
    return v


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def con(small_dir):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small_dir, t + '.parquet')}')")
    return c


def test_distinct_characters_estimate_within_five_percent(spark, con, small_dir):
    exact = dict(con.execute(DISTINCT_CHARACTERS).fetchall())
    got = {r.collection: r.characters for r in books.approx_distinct_characters(spark, small_dir).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


RANKING_QUERIES = {
    "book_ranking_job": books.book_ranking_job,
    "top_characters": books.top_characters,
    "book_pagerank_resume": books.book_pagerank_resume,
    "pagerank_history": books.pagerank_history,
    "pagerank_job": saved.pagerank_job,
    "pagerank_step": saved.pagerank_step,
    "pagerank_resume_job": saved.pagerank_resume_job,
    "rank_mass_report": saved.rank_mass_report,
    "community_leaders": books.community_leaders,
    "graph_summary": saved.graph_summary,
}
