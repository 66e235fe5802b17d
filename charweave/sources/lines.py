"""The line formats of saved mention lists, pair counts, graphs and run state.

Parsers take a DataFrame with a string ``line`` column (plus key columns) and
return typed rows; malformed lines are returned separately with a reason, so
callers can quarantine them instead of failing.  Writers format with column
expressions and write text; they fail the job on a name that the format cannot
represent, because such a line could not be read back.

Formats (``⇥`` is a tab):

* mention list    ``Ada Stone,2;Pip,1;``  (one paragraph)
* pair count      ``<Ada Stone,Pip>⇥4``
* adjacency       ``Pip⇥[A,0.2500000000000000|B,0.7500000000000000]``  (outgoing)
* rank state      ``Pip⇥;0.125;8;A,0.25,B,0.75,``  (rank, N, outgoing)
* labelled graph  ``Pip[label]⇥A,0.5;B,0.2;``  (incoming)
* ranking         ``Pip⇥0.125``
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from charweave.functions.parsing import (
    fail_if,
    has_comma,
    is_number,
    item_name,
    item_value,
    non_empty_items,
    rtrim_space,
    to_count,
    to_double,
    trim_space,
)

EDGE = "struct<id:string,weight:double>"


def keys_of(group: str | None) -> list[str]:
    return [] if group is None else [group]


def write_grouped_lines(lines: DataFrame, path: str, group: str | None, key: str, text: bool = False) -> None:
    """Write ``group, key, value`` lines clustered by ``group``.

    Rows are range-partitioned on ``(group, key)``: each task writes a
    contiguous run of groups, small groups share a task and a very large group
    spreads over several, so the number of files stays close to the number of
    tasks.  By default the lines go to a Parquet table ``group, line`` (the
    shape of the saved-state input tables), whose files readers can prune by
    group; with ``text`` they go to plain text files in one folder per group.
    Lines of a single graph have no ``group`` and always go to plain text files.
    """
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by = [*keys_of(group), key]
    clustered = lines.repartitionByRange(parts, *by).sortWithinPartitions(*by)
    if group is None:
        clustered.select("value").write.text(path)
    elif text:
        clustered.select(group, "value").write.partitionBy(group).text(path)
    else:
        clustered.select(F.col(group), F.col("value").alias("line")).write.parquet(path)


def read_grouped_lines(spark: SparkSession, path: str, group: str | None, text: bool = False) -> DataFrame:
    """Read what :func:`write_grouped_lines` wrote -> ``group, line``."""
    if group is None:
        return spark.read.text(path).select(F.col("value").alias("line"))
    if text:
        return spark.read.text(path).select(F.col(group).cast("long").alias(group), F.col("value").alias("line"))
    return spark.read.parquet(path).select(group, "line")


# ---------------------------------------------------------------- mention lists


def mention_items(line: Column) -> Column:
    """Items of a mention line: trailing tab/space stripped, split on ';' and
    optional white space, empty items dropped."""
    return non_empty_items(rtrim_space(line), r";\s*")


def parse_mention_lines(df: DataFrame, keys: Sequence[str], line: str = "line") -> tuple[DataFrame, DataFrame]:
    """-> (``keys, entity, n`` with repeated names summed, quarantined ``keys, line``).

    A line with any item that is not ``name,count`` (count a non-negative
    integer) is quarantined whole.  Empty lines give no row either way.
    """
    parsed = df.select(
        *keys,
        F.col(line),
        F.transform(
            mention_items(F.col(line)),
            lambda x: F.struct(item_name(x).alias("entity"), to_count(item_value(x)).alias("n"), has_comma(x).alias("c")),
        ).alias("items"),
    ).withColumn("ok", F.forall("items", lambda i: i["c"] & i["n"].isNotNull()))
    good = (
        parsed.where("ok")
        .select(*keys, F.explode("items").alias("i"))
        .groupBy(*keys, F.col("i.entity").alias("entity"))
        .agg(F.sum("i.n").cast("long").alias("n"))
    )
    bad = parsed.where(~F.col("ok")).select(*keys, line)
    return good, bad


def format_mention_list(entity: Column, n: Column) -> Column:
    """One ``name,count;`` item; a name holding ';' or ',' fails the job."""
    checked = fail_if(entity.contains(";") | entity.contains(","), "name cannot be written in a mention list", entity)
    return F.concat(checked, F.lit(","), n.cast("string"), F.lit(";"))


def write_mention_lines(mentions: DataFrame, path: str, key: str = "line_id", with_key: bool = True) -> None:
    """Write ``key, entity, n`` as one ``key⇥name,count;name,count;`` line per key,
    or as ``name,count;name,count;`` without the key."""
    lines = mentions.groupBy(key).agg(
        F.array_join(F.array_sort(F.collect_list(format_mention_list(F.col("entity"), F.col("n")))), "").alias("items")
    )
    start = F.concat(F.col(key).cast("string"), F.lit("\t")) if with_key else F.lit("")
    lines.select(F.concat(start, "items").alias("value")).write.text(path)


def read_mention_lines(
    spark: SparkSession, path: str, key: str = "line_id", with_key: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Read what :func:`write_mention_lines` wrote -> (``key, entity, n``, quarantine).

    Lines without a key are numbered by their place in the files."""
    if not with_key:
        raw = spark.read.text(path).select(F.monotonically_increasing_id().alias(key), F.col("value").alias("line"))
        return parse_mention_lines(raw, [key])
    raw = spark.read.text(path).select(
        F.substring_index("value", "\t", 1).cast("long").alias(key),
        F.regexp_extract("value", r"^[^\t]*\t(.*)\z", 1).alias("line"),
    )
    return parse_mention_lines(raw, [key])


# ---------------------------------------------------------------- pair counts


def _unwritable_in_pair(name: Column) -> Column:
    return name.contains(",") | name.contains("<") | name.contains(">")


def format_pair(src: Column, dst: Column, cnt: Column) -> Column:
    """``<src,dst>⇥cnt``; a name holding ',', '<' or '>' fails the job."""
    s = fail_if(_unwritable_in_pair(src) | _unwritable_in_pair(dst), "name cannot be written in a pair line", src)
    return F.concat(F.lit("<"), s, F.lit(","), dst, F.lit(">\t"), cnt.cast("string"))


def write_pair_lines(pairs: DataFrame, path: str, group: str | None = "book_id") -> None:
    """Write ``group, src, dst, cnt`` as ``<src,dst>⇥cnt`` text lines, one folder per group value."""
    lines = pairs.select(
        *keys_of(group), F.col("src").alias("_key"), format_pair(F.col("src"), F.col("dst"), F.col("cnt")).alias("value")
    )
    write_grouped_lines(lines, path, group, "_key", text=True)


def parse_pair_lines(df: DataFrame, keys: Sequence[str], line: str = "value") -> DataFrame:
    pattern = r"^<([^,]*),(.*)>\t([0-9]+)\z"
    return df.select(
        *keys,
        F.regexp_extract(line, pattern, 1).alias("src"),
        F.regexp_extract(line, pattern, 2).alias("dst"),
        F.regexp_extract(line, pattern, 3).try_cast("long").alias("cnt"),
    )


def read_pair_lines(spark: SparkSession, path: str, group: str | None = "book_id") -> DataFrame:
    return parse_pair_lines(read_grouped_lines(spark, path, group, text=True), keys_of(group), "line")


# ---------------------------------------------------------------- adjacency lists


def parse_adjacency_lines(df: DataFrame, keys: Sequence[str], line: str = "line") -> DataFrame:
    """Classify and parse adjacency lines.

    Returns ``keys, src, items (array<struct<id, weight, weight_text>>), reason``
    where ``reason`` is null for a valid line, else the first that applies:
    ``empty`` (only white space), ``no_bracket`` (no '[' or no final ']'),
    ``bad_item`` (an item without a comma or with a weight that is not a number).
    The source is the text before the first '[', trimmed.
    """
    text = F.col("_line")
    inner = F.regexp_extract(text, r"^[^\[]*\[(.*)\]\z", 1)
    raw_items = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"\|", -1))
    items = F.transform(
        raw_items,
        lambda x: F.struct(
            item_name(x).alias("id"),
            to_double(item_value(x)).alias("weight"),
            item_value(x).alias("weight_text"),
            (has_comma(x) & is_number(item_value(x))).alias("ok"),
        ),
    )
    reason = (
        F.when(trim_space(text) == "", F.lit("empty"))
        .when((F.instr(text, "[") == 0) | ~text.endswith("]"), F.lit("no_bracket"))
        .when(~F.forall("_items", lambda i: i["ok"]), F.lit("bad_item"))
    )
    return (
        df.select(*keys, F.col(line).alias("_line"))
        .withColumn("_items", items)
        .select(
            *keys,
            trim_space(F.substring_index(text, "[", 1)).alias("src"),
            F.transform(
                "_items",
                lambda i: F.struct(i["id"].alias("id"), i["weight"].alias("weight"), i["weight_text"].alias("weight_text")),
            ).alias("items"),
            reason.alias("reason"),
        )
    )


def adjacency_edges(parsed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Valid parsed adjacency lines -> one row per item: ``keys, src, dst, weight, weight_text``."""
    return (
        parsed.where(F.col("reason").isNull())
        .select(*keys, "src", F.explode("items").alias("i"))
        .select(*keys, "src", F.col("i.id").alias("dst"), F.col("i.weight").alias("weight"), F.col("i.weight_text").alias("weight_text"))
    )


def adjacency_vertices(parsed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, id``: the sources of valid parsed adjacency lines, an empty list included, and all destinations."""
    valid = parsed.where(F.col("reason").isNull())
    destinations = valid.select(*keys, F.explode("items.id").alias("id"))
    return valid.select(*keys, F.col("src").alias("id")).unionByName(destinations).distinct()


def format_weighted_list(items: Column, item_sep: str, pair_sep: str = ",", trailing: bool = False, exact: bool = False) -> Column:
    """``array<struct<id, weight>>`` -> ``id,weight<sep>id,weight`` with 16-decimal weights, or ``exact`` ones.

    Readers split an item at its last comma, so names may hold commas unless these also
    separate the items."""
    formatted = F.transform(
        items,
        lambda i: F.concat(
            fail_if(i["id"].contains(item_sep), "name cannot be written in a list", i["id"]),
            F.lit(pair_sep),
            i["weight"].cast("string") if exact else F.format_string("%.16f", i["weight"]),
            F.lit(item_sep if trailing else ""),
        ),
    )
    return F.array_join(formatted, "" if trailing else item_sep)


def write_adjacency_lines(adjacency: DataFrame, path: str, group: str | None, text: bool = False) -> None:
    """``group, src, neighbors`` -> ``src⇥[dst,w|dst,w]`` lines (see :func:`write_grouped_lines`)."""
    # The source ends at the first bracket.
    source = fail_if(F.col("src").contains("["), "name cannot be written in front of an adjacency list", F.col("src"))
    value = F.concat(
        source, F.lit("\t["), format_weighted_list(F.col("neighbors"), "|"), F.lit("]")
    )
    write_grouped_lines(adjacency.select(*keys_of(group), F.col("src").alias("_key"), value.alias("value")), path, group, "_key", text)


# ---------------------------------------------------------------- rank state


def parse_rank_state(df: DataFrame, keys: Sequence[str], line: str = "line") -> DataFrame:
    """``name⇥;rank;N;dst,w,dst,w,`` -> ``keys, vertex, rank, n_vertices, neighbors``."""
    pattern = r"^([^\t]*)\t;([^;]*);([^;]*);(.*)\z"
    text = F.col(line)
    rest = non_empty_items(F.regexp_extract(text, pattern, 4), ",")
    pairs = F.transform(
        F.sequence(F.lit(0), F.floor(F.size(rest) / 2).cast("int") - 1),
        lambda k: F.struct(F.get(rest, k * 2).alias("id"), to_double(F.get(rest, k * 2 + 1)).alias("weight")),
    )
    return df.select(
        *keys,
        F.regexp_extract(text, pattern, 1).alias("vertex"),
        to_double(F.regexp_extract(text, pattern, 2)).alias("rank"),
        to_count(F.regexp_extract(text, pattern, 3)).alias("n_vertices"),
        F.when(F.size(rest) >= 2, pairs).otherwise(F.array().cast(f"array<{EDGE}>")).alias("neighbors"),
    )


def format_rank_state(vertex: Column, rank: Column, n: Column, neighbors: Column, exact: bool = False) -> Column:
    return F.concat(
        vertex,
        F.lit("\t;"),
        rank.cast("string"),
        F.lit(";"),
        n.cast("string"),
        F.lit(";"),
        F.coalesce(format_weighted_list(neighbors, ",", ",", trailing=True, exact=exact), F.lit("")),
    )


def write_rank_state(state: DataFrame, path: str, group: str | None, text: bool = False, exact: bool = False) -> None:
    """``group, vertex, rank, n_vertices, neighbors`` -> rank-state lines (see :func:`write_grouped_lines`)."""
    value = format_rank_state(F.col("vertex"), F.col("rank"), F.col("n_vertices"), F.col("neighbors"), exact)
    write_grouped_lines(state.select(*keys_of(group), F.col("vertex").alias("_key"), value.alias("value")), path, group, "_key", text)


def read_rank_state(spark: SparkSession, path: str, group: str | None, text: bool = False) -> DataFrame:
    return parse_rank_state(read_grouped_lines(spark, path, group, text), keys_of(group))


# ---------------------------------------------------------------- labelled graph


def parse_label_state(df: DataFrame, keys: Sequence[str], line: str = "line") -> DataFrame:
    """``name[label]⇥src,w;src,w;`` -> ``keys, vertex, label, incoming``.

    ``name`` is the text before the last '[' of the part before the tab and
    ``label`` the text inside the final brackets; items are edges into ``name``.
    """
    text = F.col(line)
    head = F.substring_index(text, "\t", 1)
    rest = F.when(F.instr(text, "\t") > 0, F.regexp_extract(text, r"^[^\t]*\t(.*)\z", 1)).otherwise(F.lit(""))
    head_pattern = r"^(.*)\[([^\[]*)\]\z"
    items = F.transform(
        non_empty_items(rest, ";"),
        lambda x: F.struct(item_name(x).alias("id"), to_double(item_value(x)).alias("weight"), item_value(x).alias("weight_text")),
    )
    return df.select(
        *keys,
        F.regexp_extract(head, head_pattern, 1).alias("vertex"),
        F.regexp_extract(head, head_pattern, 2).alias("label"),
        items.alias("incoming_text"),
    ).select(
        *keys,
        "vertex",
        "label",
        F.transform("incoming_text", lambda i: F.struct(i["id"].alias("id"), i["weight"].alias("weight"))).alias("incoming"),
        "incoming_text",
    )


def _unwritable_head(vertex: Column, label: Column) -> Column:
    # The label starts at the last bracket in front of the first tab.
    return vertex.contains("\t") | label.contains("[") | label.contains("\t")


def format_label_state(vertex: Column, label: Column, incoming: Column, exact: bool = False) -> Column:
    return F.concat(
        fail_if(_unwritable_head(vertex, label), "name cannot be written in a labelled graph", vertex),
        F.lit("["),
        label,
        F.lit("]\t"),
        F.coalesce(format_weighted_list(incoming, ";", ",", trailing=True, exact=exact), F.lit("")),
    )


def write_label_state(state: DataFrame, path: str, group: str | None, text: bool = False, exact: bool = False) -> None:
    """``group, vertex, label, incoming`` -> labelled-graph lines (see :func:`write_grouped_lines`)."""
    value = format_label_state(F.col("vertex"), F.col("label"), F.col("incoming"), exact)
    write_grouped_lines(state.select(*keys_of(group), F.col("vertex").alias("_key"), value.alias("value")), path, group, "_key", text)


def set_aside_unwritable(state: DataFrame, group: str | None) -> tuple[DataFrame, DataFrame]:
    """-> (the part of a labelled graph that its line format can hold, ``group, vertex, label, sources`` of the rest).

    A vertex whose name or label cannot be written has no line.  Otherwise only the edges from
    ``sources`` are missing from its line.
    """
    unwritable = _unwritable_head(F.col("vertex"), F.col("label"))
    lost = F.transform(F.filter("incoming", lambda i: i["id"].contains(";")), lambda i: i["id"])
    rest = state.where(unwritable | (F.size(lost) > 0)).select(*keys_of(group), "vertex", "label", lost.alias("sources"))
    return state.where(~unwritable).withColumn("incoming", F.filter("incoming", lambda i: ~i["id"].contains(";"))), rest


def read_label_state(spark: SparkSession, path: str, group: str | None, text: bool = False) -> DataFrame:
    return parse_label_state(read_grouped_lines(spark, path, group, text), keys_of(group))


# ---------------------------------------------------------------- ranking


def write_ranking(ranks: DataFrame, path: str, group: str | None) -> None:
    """Write ``group, vertex, rank, pos`` as ``name⇥rank`` lines: one file per
    group value, lines in ``pos`` order.

    The partition count is given explicitly so that adaptive execution keeps
    the groups spread over that many tasks instead of merging small ones into
    a single task that would create every group's file in turn.  A ranking without
    a group is written by several tasks, as numbered files that follow each other.
    """
    parts = int(ranks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    value = F.concat(F.col("vertex"), F.lit("\t"), F.col("rank").cast("string")).alias("value")
    if group is None:
        ranks.repartitionByRange(parts, "pos").sortWithinPartitions("pos").select(value).write.text(path)
        return
    ordered = ranks.repartition(parts, F.col(group)).sortWithinPartitions(group, "pos")
    ordered.select(F.col(group), value).write.partitionBy(group).text(path)


def read_ranking(spark: SparkSession, path: str, group: str | None) -> DataFrame:
    """Read ranking files back: ``group, vertex, rank, pos`` with ``pos`` the
    line's 1-based place within its group's files.

    Spark reads files and their splits in any order, so lines are put in order by file
    name, split and place within the split.
    """
    from charweave.operators.ordering import positions

    raw = spark.read.text(path).select(
        *[F.col(g).cast("long").alias(g) for g in keys_of(group)],
        F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("row")).alias("_place"),
        F.regexp_extract("value", r"^(.*)\t([^\t]*)\z", 1).alias("vertex"),
        F.regexp_extract("value", r"^(.*)\t([^\t]*)\z", 2).cast("double").alias("rank"),
    )
    return positions(raw, keys_of(group), [F.col("_place").asc()]).drop("_place")
