"""DuckDB statements stating what the jobs over saved line files return.

Parsing follows the line formats with regular expressions; ``WS`` is Java's
``\\s`` spelled out (RE2's ``\\s`` lacks the vertical tab).
"""

from __future__ import annotations

WS = r"[ \t\n\x0B\f\r]"
# A decimal number, optionally signed, optionally with an exponent: 0.25, .5, 6.25E-4
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Mention lines: items split on ';' and optional white space; a line with any
# item that is not 'name,count' is left out whole; repeated names add.
MENTION_ITEMS = rf"""
items AS (
  SELECT rec_id, book_id,
         list_filter(regexp_split_to_array(regexp_replace(line, '{WS}+$', ''), ';{WS}*'), lambda s: s <> '') AS raw
  FROM mention_lines
),
checked AS (
  SELECT rec_id, book_id, raw,
         list_bool_and(list_transform(raw, lambda s: regexp_matches(s, ',[0-9]+$'))) AS ok
  FROM items
),
mentions AS (
  SELECT rec_id, book_id, regexp_extract(item, '^(.*),([^,]*)$', 1) AS entity,
         sum(CAST(regexp_extract(item, '^(.*),([^,]*)$', 2) AS BIGINT))::BIGINT AS n
  FROM (SELECT rec_id, book_id, unnest(raw) AS item FROM checked WHERE ok OR len(raw) = 0)
  GROUP BY 1, 2, 3
),
pairs AS (
  SELECT a.book_id, a.entity AS src, b.entity AS dst, sum(2 * a.n * b.n)::BIGINT AS cnt
  FROM mentions a JOIN mentions b ON a.rec_id = b.rec_id AND a.entity <> b.entity
  GROUP BY 1, 2, 3
)"""

READ_MENTION_LINES = f"""WITH {MENTION_ITEMS}
SELECT rec_id, book_id, entity, n FROM mentions"""

COOCCURRENCE_JOB = f"""WITH {MENTION_ITEMS}
SELECT book_id, src, dst, cnt FROM pairs"""

NORMALIZE_EDGES = f"""WITH {MENTION_ITEMS}
SELECT book_id, src, dst, cnt, cnt::DOUBLE / (sum(cnt) OVER (PARTITION BY book_id, src))::DOUBLE AS weight
FROM pairs WHERE cnt > 0"""

# Adjacency lines, one row per distinct rec_id, with the first failing check.
ADJACENCY = rf"""
distinct_lines AS (
  SELECT rec_id, any_value(graph_id) AS graph_id, any_value(line) AS line, count(*)::BIGINT AS copies
  FROM adjacency_lines GROUP BY rec_id
),
split_lines AS (
  SELECT *, regexp_replace(split_part(line, '[', 1), '^{WS}+|{WS}+$', '', 'g') AS src,
         CASE WHEN regexp_extract(line, '^[^\[]*\[(.*)\]$', 1) = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_extract(line, '^[^\[]*\[(.*)\]$', 1), '|') END AS raw
  FROM distinct_lines
),
validated AS (
  SELECT *,
         CASE WHEN regexp_full_match(line, '{WS}*') THEN 'empty'
              WHEN NOT contains(line, '[') OR NOT ends_with(line, ']') THEN 'no_bracket'
              WHEN NOT list_bool_and(list_transform(raw, lambda s: contains(s, ',')
                       AND regexp_matches(regexp_extract(s, '^(.*),([^,]*)$', 2), '{NUMBER}'))) THEN 'bad_item'
         END AS reason
  FROM split_lines
),
items AS (
  SELECT graph_id, src, regexp_extract(item, '^(.*),([^,]*)$', 1) AS dst,
         CAST(regexp_extract(item, '^(.*),([^,]*)$', 2) AS DOUBLE) AS weight,
         CAST(regexp_extract(item, '^(.*),([^,]*)$', 2) AS DECIMAL(38,30)) AS weight_dec
  FROM (SELECT graph_id, src, unnest(raw) AS item FROM validated WHERE reason IS NULL)
),
edges AS (
  SELECT graph_id, src, dst, sum(weight) AS weight, sum(weight_dec) AS weight_dec FROM items GROUP BY 1, 2, 3
),
vertices AS (
  SELECT graph_id, src AS vertex FROM validated WHERE reason IS NULL
  UNION
  SELECT graph_id, dst FROM items
)"""

VALIDATE_ADJACENCY_LINES = f"""WITH {ADJACENCY}
SELECT rec_id, graph_id, reason, copies FROM validated"""

READ_ADJACENCY_LINES = f"""WITH {ADJACENCY}
SELECT graph_id, src, dst, weight FROM edges"""

LPA_INIT = f"""WITH {ADJACENCY}
SELECT graph_id, vertex, vertex AS label FROM vertices"""

# Saved rank state: 'name<TAB>;rank;N;dst,weight,dst,weight,'.
RANK_STATE = rf"""
rank_state AS (
  SELECT rec_id, graph_id, round,
         regexp_extract(line, '^([^\t]*)\t;([^;]*);([^;]*);(.*)$', 1) AS vertex,
         regexp_extract(line, '^([^\t]*)\t;([^;]*);([^;]*);(.*)$', 2) AS rank_text,
         regexp_extract(line, '^([^\t]*)\t;([^;]*);([^;]*);(.*)$', 3) AS n_text,
         list_filter(string_split(regexp_extract(line, '^([^\t]*)\t;([^;]*);([^;]*);(.*)$', 4), ','), lambda s: s <> '') AS rest
  FROM rank_state_lines
),
parsed_rank_state AS (
  SELECT rec_id, graph_id, round, vertex,
         CASE WHEN regexp_matches(rank_text, '{NUMBER}') THEN CAST(rank_text AS DOUBLE) END AS rank,
         CASE WHEN regexp_full_match(n_text, '[0-9]+') THEN TRY_CAST(n_text AS BIGINT) END AS n_vertices,
         list_transform(range(0, len(rest) // 2), lambda k: {{
             'id': rest[2 * k + 1],
             'weight': CASE WHEN regexp_matches(rest[2 * k + 2], '{NUMBER}') THEN CAST(rest[2 * k + 2] AS DOUBLE) END}})
           AS neighbors
  FROM rank_state
)"""

READ_RANK_STATE = f"""WITH {RANK_STATE}
SELECT rec_id, graph_id, round, vertex, rank, n_vertices, neighbors FROM parsed_rank_state"""

RANKING_SINK = f"""WITH {RANK_STATE}
SELECT graph_id, vertex, rank, row_number() OVER (PARTITION BY graph_id ORDER BY rank DESC, vertex) AS pos
FROM parsed_rank_state"""

# Saved labelled graph: 'name[label]<TAB>src,weight;src,weight;' listing incoming edges.
LABEL_STATE = r"""
label_heads AS (
  SELECT rec_id, graph_id, round, split_part(line, chr(9), 1) AS head,
         CASE WHEN contains(line, chr(9)) THEN regexp_extract(line, '^[^\t]*\t(.*)$', 1) ELSE '' END AS rest
  FROM label_state_lines
),
label_state AS (
  SELECT rec_id, graph_id, round,
         regexp_extract(head, '^(.*)\[([^\[]*)\]$', 1) AS vertex,
         regexp_extract(head, '^(.*)\[([^\[]*)\]$', 2) AS label,
         list_transform(list_filter(string_split(rest, ';'), lambda s: s <> ''), lambda x: {
             'id': regexp_extract(x, '^(.*),([^,]*)$', 1),
             'weight': regexp_extract(x, '^(.*),([^,]*)$', 2)}) AS items
  FROM label_heads
),
state_items AS (
  SELECT graph_id, vertex AS dst, unnest(items) AS item FROM label_state
),
state_edges AS (
  SELECT graph_id, item.id AS src, dst, sum(CAST(item.weight AS DECIMAL(38,30))) AS weight_dec
  FROM state_items GROUP BY 1, 2, 3
),
state_start AS (
  SELECT graph_id, vertex AS id, label FROM label_state
  UNION ALL
  SELECT DISTINCT e.graph_id, e.src, e.src FROM state_edges e
  WHERE NOT EXISTS (SELECT 1 FROM label_state s WHERE s.graph_id = e.graph_id AND s.vertex = e.src)
),
saved_round AS (SELECT graph_id, max(round) AS round FROM label_state GROUP BY graph_id)"""



def label_rounds(start: str, edges: str, weight: str, rounds: int) -> str:
    """CTEs ``l1 .. l{rounds}``: synchronous label propagation per ``graph_id`` from
    labels ``{start}(graph_id, id, label)`` over ``{edges}(graph_id, src, dst, {weight})``.
    Highest summed weight wins, ties to the smallest label, no votes keeps the label."""
    steps = [f"l0 AS MATERIALIZED (SELECT graph_id, id, label FROM {start})"]
    for r in range(1, rounds + 1):
        steps.append(
            f"""l{r} AS MATERIALIZED (
  SELECT p.graph_id, p.id, coalesce(b.label, p.label) AS label
  FROM l{r - 1} p LEFT JOIN (
    SELECT graph_id, id, label FROM (
      SELECT e.graph_id, e.src AS id, l.label, sum(e.{weight}) AS score
      FROM {edges} e JOIN l{r - 1} l ON l.graph_id = e.graph_id AND l.id = e.dst
      GROUP BY 1, 2, 3)
    QUALIFY row_number() OVER (PARTITION BY graph_id, id ORDER BY score DESC, label) = 1
  ) b ON b.graph_id = p.graph_id AND b.id = p.id
)"""
        )
    return ",\n".join(steps)


READ_LABEL_STATE = f"""WITH {LABEL_STATE}
SELECT rec_id, graph_id, round, vertex, label,
       list_transform(items, lambda i: {{'id': i.id,
           'weight': CASE WHEN regexp_matches(i.weight, '{NUMBER}') THEN CAST(i.weight AS DOUBLE) END}}) AS incoming
FROM label_state"""

LPA_VOTES = f"""WITH {LABEL_STATE}
SELECT e.graph_id, e.src AS vertex, l.label, CAST(sum(e.weight_dec) AS DECIMAL(28,16)) AS score
FROM state_edges e JOIN state_start l ON l.graph_id = e.graph_id AND l.id = e.dst
GROUP BY 1, 2, 3"""

LPA_STEP = f"""WITH {LABEL_STATE},
{label_rounds("state_start", "state_edges", "weight_dec", 1)}
SELECT l.graph_id, l.id AS vertex, l.label, CAST(r.round + 1 AS INTEGER) AS round
FROM l1 l JOIN saved_round r USING (graph_id)"""

LABEL_PROPAGATION_RESUME_JOB = f"""WITH {LABEL_STATE},
{label_rounds("state_start", "state_edges", "weight_dec", 3)}
SELECT l.graph_id, l.id AS vertex, l.label, CAST(r.round + 3 AS INTEGER) AS round
FROM l3 l JOIN saved_round r USING (graph_id)"""

LABEL_PROPAGATION_JOB = f"""WITH {ADJACENCY},
start AS (SELECT graph_id, vertex AS id, vertex AS label FROM vertices),
{label_rounds("start", "edges", "weight_dec", 5)}
SELECT graph_id, id AS vertex, label FROM l5"""

SAVED_GRAPH_COMMUNITY_SIZES = f"""WITH {ADJACENCY},
start AS (SELECT graph_id, vertex AS id, vertex AS label FROM vertices),
{label_rounds("start", "edges", "weight_dec", 5)}
SELECT graph_id, label, count(*)::BIGINT AS size, min(id) AS smallest FROM l5 GROUP BY graph_id, label"""

TRANSPOSE_GRAPH = f"""WITH {ADJACENCY}
SELECT graph_id, dst AS vertex, list_sort(list({{'id': src, 'weight': weight}})) AS incoming
FROM edges GROUP BY graph_id, dst"""

STATEMENTS = {
    "read_rank_state": READ_RANK_STATE,
    "ranking_sink": RANKING_SINK,
    "read_label_state": READ_LABEL_STATE,
    "lpa_votes": LPA_VOTES,
    "lpa_step": LPA_STEP,
    "label_propagation_resume_job": LABEL_PROPAGATION_RESUME_JOB,
    "label_propagation_job": LABEL_PROPAGATION_JOB,
    "transpose_graph": TRANSPOSE_GRAPH,
    "saved_graph_community_sizes": SAVED_GRAPH_COMMUNITY_SIZES,
    "read_mention_lines": READ_MENTION_LINES,
    "cooccurrence_job": COOCCURRENCE_JOB,
    "normalize_edges": NORMALIZE_EDGES,
    "pairs_round_trip": COOCCURRENCE_JOB,
    "validate_adjacency_lines": VALIDATE_ADJACENCY_LINES,
    "read_adjacency_lines": READ_ADJACENCY_LINES,
    "lpa_init": LPA_INIT,
}
