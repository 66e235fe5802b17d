"""Book text and name lists -> mentions, co-occurrence graphs, rankings, communities.

The mention step (see :mod:`charweave.operators.matching`) is the only one that
touches the text; everything after it works on counted mentions, which are
orders of magnitude smaller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charweave.functions.text import raw_pieces, tokens
from charweave.operators import graph as G
from charweave.operators import lexicon as LX
from charweave.operators import matching as M
from charweave.operators.communities import label_propagation
from charweave.operators.ordering import positions
from charweave.operators.pagerank import initial_ranks, pagerank, rank_sort_keys
from charweave.operators.repeats import without_repeats
from charweave.session import cut_lineage, new_run_dir
from charweave.sources import lines as LN
from charweave.sources.tables import read_books, read_name_entries, read_text_lines

BOOK = ["book_id"]
PARAGRAPH = ["line_id", "book_id"]
ROUNDS = 5

# ---------------------------------------------------------------- inputs


def paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct ``line_id`` with non-null text, text unchanged.

    Only the texts of lines that were loaded more than once are shuffled.
    """
    return (
        without_repeats(read_text_lines(spark, data_dir), "line_id")
        .where(F.col("text").isNotNull())
        .select("line_id", "book_id", "file_path", "line_no", "text", "loaded_at")
    )


def line_columns(spark: SparkSession, data_dir: str, *columns) -> DataFrame:
    """``line_id`` and other short columns of every distinct line; the text is not read."""
    return read_text_lines(spark, data_dir).select("line_id", *columns).dropDuplicates(["line_id"])


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed names per book with their words."""
    return LX.clean_names(read_name_entries(spark, data_dir))


def matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted matches of every paragraph against its book's name list."""
    return M.find_matches(read_text_lines(spark, data_dir), read_name_entries(spark, data_dir))


def mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``book_id, line_id, entity, n``: credits per paragraph and character."""
    return M.mention_counts(matches(spark, data_dir)).select("book_id", "line_id", "entity", "n")


def edges_from_mentions(mention_df: DataFrame) -> DataFrame:
    counts = G.cooccurrence_counts(mention_df, PARAGRAPH, BOOK)
    return G.normalize_edges(counts, BOOK, merged=True)


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``book_id, src, dst, cnt, weight``: each book's weighted co-occurrence graph."""
    # Pairs join the mentions with themselves: written first, these are found only once.
    return edges_from_mentions(cut_lineage(mentions(spark, data_dir)))


def _book_vertices(edge_df: DataFrame) -> DataFrame:
    return G.graph_vertices(edge_df, BOOK, include_dst=False)


def ranks_from_edges(edge_df: DataFrame, rounds: int = ROUNDS, history: bool = False) -> DataFrame:
    return pagerank(edge_df, rounds, BOOK, vertices=_book_vertices(edge_df), history=history)


def labels_from_edges(edge_df: DataFrame, rounds: int = ROUNDS, history: bool = False) -> DataFrame:
    """Label propagation voting with the integer counts (exact; the same
    arg-max as the weights, which only divide by the voter's total)."""
    return label_propagation(edge_df, rounds, BOOK, weight="cnt", vertices=_book_vertices(edge_df), history=history)


def ranking_from_edges(edge_df: DataFrame) -> DataFrame:
    ranks = ranks_from_edges(edge_df).select("book_id", F.col("id").alias("entity"), "rank")
    return positions(ranks, BOOK, rank_sort_keys("rank", "entity"))


# ---------------------------------------------------------------- scans


def scan_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    return paragraphs(spark, data_dir)


def scan_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionary(spark, data_dir)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, pos, token`` for every distinct paragraph, emptied tokens kept."""
    return M.token_table(paragraphs(spark, data_dir).select("line_id", "book_id", "text")).select(
        "line_id", "pos", "token"
    )


# ---------------------------------------------------------------- dictionary


def classify_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return LX.classify_names(dictionary(spark, data_dir)).select("book_id", "name", "n_words", "is_alias")


def alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return LX.alias_candidates(LX.classify_names(dictionary(spark, data_dir)))


def dictionary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return LX.dictionary_report(read_name_entries(spark, data_dir))


# ---------------------------------------------------------------- matching


def match_full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.full_name_matches(matches(spark, data_dir))


def resolve_unique_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.unique_alias_matches(matches(spark, data_dir))


def resolve_ambiguous_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.settled_ambiguous_aliases(matches(spark, data_dir))


def dropped_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.unsettled_aliases(matches(spark, data_dir))


def extract_mentions_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Text and name lists -> the mention table, written as parquet and returned."""
    target = new_run_dir(spark, "extract_mentions_job", out_dir) + "/mentions"
    mentions(spark, data_dir).write.parquet(target)
    return spark.read.parquet(target)


def mentions_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each paragraph's mentions as a ``name,count;`` line and read them back."""
    target = new_run_dir(spark, "mentions_round_trip", out_dir) + "/mention_lines"
    LN.write_mention_lines(mentions(spark, data_dir), target, key="line_id")
    back, _ = LN.read_mention_lines(spark, target, key="line_id")
    return back.select("line_id", "entity", "n")


def mention_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested ``entity -> n`` map per paragraph with at least one mention."""
    return (
        mentions(spark, data_dir)
        .groupBy("line_id", "book_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("entity", "n"))).alias("mentions"), F.sum("n").alias("total"))
        .select("line_id", "book_id", "mentions", F.size("mentions").alias("size"), F.col("total").cast("long"))
    )


def book_mention_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals_from_mentions(mentions(spark, data_dir))


def totals_from_mentions(mention_df: DataFrame) -> DataFrame:
    return mention_df.groupBy("book_id", "entity").agg(
        F.sum("n").cast("long").alias("mentions"), F.countDistinct("line_id").alias("paragraphs")
    )


def chapter_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per chapter file; ``first_line`` is the earliest line mentioning the character."""
    files = line_columns(spark, data_dir, "file_path", "line_no")
    return (
        mentions(spark, data_dir)
        .join(files, "line_id")
        .groupBy("book_id", "file_path", "entity")
        .agg(F.sum("n").cast("long").alias("mentions"), F.min("line_no").alias("first_line"))
    )


def utc_day(ts):
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per UTC load day, book and character."""
    days = line_columns(spark, data_dir, utc_day(F.col("loaded_at")).alias("day"))
    return (
        mentions(spark, data_dir)
        .join(days, "line_id")
        .groupBy("day", "book_id", "entity")
        .agg(F.sum("n").cast("long").alias("mentions"), F.countDistinct("line_id").alias("paragraphs"))
    )


def mention_density_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book: paragraphs, those with a mention, words, mentions, mentions per 1000 words."""
    # Words are counted before copies of a line are dropped, so that no text moves.
    lines = read_text_lines(spark, data_dir).where(F.col("text").isNotNull())
    paras = lines.select("line_id", "book_id", F.size(raw_pieces(F.col("text"))).alias("words")).dropDuplicates(["line_id"])
    per_line = mentions(spark, data_dir).groupBy("line_id").agg(F.sum("n").alias("m"))
    return (
        paras.join(per_line, "line_id", "left")
        .groupBy("book_id")
        .agg(
            F.count(F.lit(1)).alias("paragraphs"),
            F.count("m").alias("with_mentions"),
            F.sum("words").cast("long").alias("words"),
            F.coalesce(F.sum("m"), F.lit(0)).cast("long").alias("mentions"),
        )
        .withColumn("per_thousand", F.try_divide(F.col("mentions") * F.lit(1000.0), F.col("words").cast("double")))
    )


def approx_distinct_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct (book, character) pairs mentioned per collection (HyperLogLog++,
    about 1% relative error)."""
    shelves = read_books(spark, data_dir).select("book_id", "collection")
    characters = mentions(spark, data_dir).select("book_id", "entity")
    return (
        characters.join(shelves, "book_id", "left")
        .groupBy("collection")
        .agg(F.approx_count_distinct(F.concat_ws("\u0001", F.col("book_id").cast("string"), F.col("entity")), 0.01).alias("characters"))
    )


def approx_top_characters(spark: SparkSession, data_dir: str, k: int = 100, tracked: int = 10_000) -> DataFrame:
    """Estimate the ``k`` most mentioned characters (book, name) of the corpus.

    A sketch keeps ``tracked`` candidates with their counts while the mentions pass by, and
    sketches of different tasks are merged, so memory does not grow with the number of
    characters.  Counts are off by at most about ``3.5 / tracked`` of all mentions.
    Output: ``book_id, entity, estimate``.
    """
    credited = matches(spark, data_dir).where(F.col("entity").isNotNull())
    named = credited.select(F.concat_ws("\u0001", F.col("book_id").cast("string"), F.col("entity")).alias("name"))
    top = named.agg(F.expr(f"approx_top_k(name, {k}, {tracked})").alias("top")).select(F.explode("top").alias("t"))
    return top.select(
        F.substring_index("t.item", "\u0001", 1).cast("long").alias("book_id"),
        F.substring_index("t.item", "\u0001", -1).alias("entity"),
        F.col("t.count").alias("estimate"),
    )


# ---------------------------------------------------------------- graph


def graph_build_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-book weighted co-occurrence graph, written as a table and returned."""
    target = new_run_dir(spark, "graph_build_job", out_dir) + "/edges"
    edges(spark, data_dir).write.parquet(target)
    return spark.read.parquet(target)


def adjacency_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each book's weighted graph as ``Src⇥[Dst,w|Dst,w]`` text lines with
    16-decimal weights (one folder per book) and read the edges back.

    This is the saved-graph format that :func:`charweave.plans.saved.pagerank_job`
    and the other saved-graph jobs read, so a graph built here can be ranked or
    partitioned by them.  Weights come back rounded to 16 decimals.
    """
    target = new_run_dir(spark, "adjacency_round_trip", out_dir) + "/adjacency"
    adjacency = G.adjacency_lists(edges(spark, data_dir), BOOK)
    LN.write_adjacency_lines(adjacency, target, "book_id", text=True)
    lines = LN.read_grouped_lines(spark, target, "book_id", text=True)
    parsed = LN.parse_adjacency_lines(lines, BOOK)
    return LN.adjacency_edges(parsed, BOOK).select("book_id", "src", "dst", "weight")


def paragraph_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.paragraph_pairs(cut_lineage(mentions(spark, data_dir)), PARAGRAPH, BOOK).select(
        "line_id", "book_id", "src", "dst", "cnt"
    )


def out_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = G.cooccurrence_counts(cut_lineage(mentions(spark, data_dir)), PARAGRAPH, BOOK)
    return G.out_strength(counts, BOOK)


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.adjacency_lists(edges(spark, data_dir), BOOK).select("book_id", "src", "neighbors", "n_neighbors")


# ---------------------------------------------------------------- ranking


def pagerank_init(spark: SparkSession, data_dir: str) -> DataFrame:
    verts = _book_vertices(edges(spark, data_dir))
    return initial_ranks(verts, BOOK).select("book_id", F.col("id").alias("vertex"), "rank", "n_vertices")


def pagerank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    edge_df = cut_lineage(edges(spark, data_dir))
    return ranks_from_edges(edge_df, history=True).select(
        "book_id", F.col("id").alias("vertex"), "round", "rank"
    )


def book_ranking_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank each book's characters by five rounds of weighted PageRank; the
    ranking is written per book (a table partitioned by nothing but sorted by
    book and place) and returned."""
    target = new_run_dir(spark, "book_ranking_job", out_dir) + "/ranking"
    ranking = ranking_from_edges(cut_lineage(edges(spark, data_dir)))
    ranking.select("book_id", "entity", "rank", "pos").sortWithinPartitions("book_id", "pos").write.parquet(target)
    return spark.read.parquet(target)


def book_pagerank_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, first: int = 2, more: int = 3
) -> DataFrame:
    """Rank each book's graph for ``first`` rounds, save the state as rank-state
    lines (``Name⇥;rank;N;Dst,w,``) with the graph, read it back and run ``more``
    rounds from it: a run stopped after any round resumes from its files.

    Returns ``book_id, entity, rank, round``; the ranks equal ``first + more``
    uninterrupted rounds up to the 16-decimal rounding of the saved weights.
    """
    path = new_run_dir(spark, "book_pagerank_resume", out_dir) + "/rank_state"
    edge_df = cut_lineage(edges(spark, data_dir))
    ranks = ranks_from_edges(edge_df, rounds=first)
    neighbors = G.adjacency_lists(edge_df, BOOK).select("book_id", F.col("src").alias("id"), "neighbors")
    state = ranks.join(neighbors, ["book_id", "id"], "left").select(
        "book_id",
        F.col("id").alias("vertex"),
        "rank",
        "n_vertices",
        F.coalesce("neighbors", F.array().cast("array<struct<id:string,weight:double>>")).alias("neighbors"),
    )
    LN.write_rank_state(state, path, "book_id")
    saved_state = cut_lineage(LN.read_rank_state(spark, path, "book_id"))
    saved_edges = saved_state.select("book_id", F.col("vertex").alias("src"), F.explode("neighbors").alias("e")).select(
        "book_id", "src", F.col("e.id").alias("dst"), F.col("e.weight").alias("weight")
    )
    start = saved_state.select("book_id", F.col("vertex").alias("id"), "rank", "n_vertices")
    resumed = pagerank(saved_edges, more, BOOK, initial=start)
    return resumed.select("book_id", F.col("id").alias("entity"), "rank", F.lit(first + more).alias("round"))


def top_characters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    ranking = ranking_from_edges(cut_lineage(edges(spark, data_dir)))
    return ranking.where(F.col("pos") <= k).select("book_id", "pos", "entity", "rank")


# ---------------------------------------------------------------- communities


def book_labels(edge_df: DataFrame) -> DataFrame:
    return labels_from_edges(edge_df).select("book_id", F.col("id").alias("entity"), "label")


def labelled_graph_from_edges(edge_df: DataFrame, labels: DataFrame) -> DataFrame:
    incoming = G.incoming_lists(edge_df.select("book_id", "src", "dst", "weight"), BOOK).select(
        "book_id", F.col("vertex").alias("entity"), "incoming"
    )
    return labels.join(incoming, ["book_id", "entity"], "left").select(
        "book_id",
        "entity",
        "label",
        F.coalesce(F.col("incoming"), F.array().cast("array<struct<id:string,weight:double>>")).alias("incoming"),
    )


def write_labelled_graph(state: DataFrame, run_dir: str, group: str) -> None:
    """Write a table of lines, and what these cannot hold as a table of its own: no name stops a job."""
    writable, rest = LN.set_aside_unwritable(state, group)
    LN.write_label_state(writable, run_dir + "/labelled_graph", group)
    rest.write.parquet(run_dir + "/not_in_labelled_graph")


def book_communities_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five rounds of label propagation per book; the labelled graph (label plus
    incoming edges per character) is written as a table of lines."""
    run = new_run_dir(spark, "book_communities_job", out_dir)
    edge_df = cut_lineage(edges(spark, data_dir))
    labels = cut_lineage(book_labels(edge_df))
    state = labelled_graph_from_edges(edge_df, labels).select(
        "book_id", F.col("entity").alias("vertex"), "label", "incoming"
    )
    write_labelled_graph(state, run, "book_id")
    return labels


def labelled_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    edge_df = cut_lineage(edges(spark, data_dir))
    return labelled_graph_from_edges(edge_df, book_labels(edge_df))


def label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    edge_df = cut_lineage(edges(spark, data_dir))
    return labels_from_edges(edge_df, history=True).select(
        "book_id", F.col("id").alias("entity"), "round", "label"
    )


def community_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = book_labels(cut_lineage(edges(spark, data_dir)))
    return labels.groupBy("book_id", "label").agg(
        F.count(F.lit(1)).alias("size"), F.array_sort(F.collect_list("entity")).alias("members")
    )


def community_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most central member of each community: highest five-round rank
    (rounded to 12 decimals), ties to the smallest name."""
    edge_df = cut_lineage(edges(spark, data_dir))
    labels = book_labels(edge_df)
    ranks = ranks_from_edges(edge_df).select("book_id", F.col("id").alias("entity"), "rank")
    joined = labels.join(ranks, ["book_id", "entity"])
    best = F.min(F.struct((-F.round("rank", 12)).alias("k"), F.col("entity"), F.col("rank")))
    return (
        joined.groupBy("book_id", "label")
        .agg(best.alias("b"), F.sum("rank").alias("share"))
        .select("book_id", "label", F.col("b.entity").alias("leader"), F.col("b.rank").alias("leader_rank"), "share")
    )
