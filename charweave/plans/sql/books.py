"""DuckDB statements stating what the book jobs return.

They describe the results independently of the Spark plans: the greedy scan is
a recursive walk over each paragraph's hits instead of an array fold, and the
dictionary is classified with ``EXISTS`` tests instead of joins.  Tables are
views named after the input tables.  ``WS`` is Java's ``\\s`` (space, tab,
newline, vertical tab, form feed, carriage return), spelled out because RE2's
``\\s`` lacks the vertical tab.
"""

from __future__ import annotations

WS = r"[ \t\n\x0B\f\r]"
# Piece separators of the tokenizer: white space and . , " ? !
SEP = r'[ \t\n\x0B\f\r.,"?!]'

# Distinct trimmed names per book with their words.
NAMES = rf"""
names AS (
  SELECT DISTINCT book_id, array_to_string(words, ' ') AS name, words
  FROM (
    SELECT book_id, regexp_split_to_array(trimmed, '{WS}+') AS words
    FROM (SELECT book_id, regexp_replace(name, '^{WS}+|{WS}+$', '', 'g') AS trimmed FROM name_entries)
    WHERE trimmed IS NOT NULL AND trimmed <> ''
  )
)"""

# Full names and aliases: a one-word name is an alias when a longer name of the
# same book has it as a word.
LEXICON = rf"""{NAMES},
lexicon AS (
  SELECT n.book_id, n.name, n.words, CAST(len(n.words) AS INTEGER) AS n_words,
         (len(n.words) = 1 AND EXISTS (
            SELECT 1 FROM names m
            WHERE m.book_id = n.book_id AND len(m.words) > 1 AND list_contains(m.words, n.name))) AS is_alias
  FROM names n
),
candidates AS (
  SELECT a.book_id, a.name AS alias, list_sort(list(DISTINCT f.name)) AS candidates
  FROM lexicon a JOIN lexicon f
    ON f.book_id = a.book_id AND NOT f.is_alias AND list_contains(f.words, a.name)
  WHERE a.is_alias
  GROUP BY a.book_id, a.name
)"""

# Distinct paragraphs and their cleaned tokens (emptied pieces kept in place).
PARAGRAPHS = """
paragraphs AS (
  SELECT DISTINCT line_id, book_id, file_path, line_no, text, loaded_at FROM text_lines WHERE text IS NOT NULL
)"""

TOKENS = rf"""{PARAGRAPHS},
pieces AS (
  SELECT line_id, book_id,
         CASE WHEN body = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(body, '{SEP}+') END AS raw
  FROM (SELECT line_id, book_id, regexp_replace(text, '{SEP}+$', '') AS body FROM paragraphs)
),
line_tokens AS (
  SELECT line_id, book_id, list_transform(raw, lambda p: regexp_replace(p, '[^A-Za-z-]', '', 'g')) AS toks
  FROM pieces
),
tokens AS (
  SELECT line_id, book_id, toks, CAST(unnest(range(0, len(toks))) AS INTEGER) AS pos, unnest(toks) AS token
  FROM line_tokens
)"""

# Greedy matching: at each position the longest full name of one to three
# words, else an alias; a recursive walk accepts a hit when it starts at or
# after the end of the last accepted one.  Then aliases are settled.
MATCHES = rf"""WITH RECURSIVE {LEXICON},{TOKENS},
full_hits AS (
  SELECT t.line_id, t.book_id, t.pos, l.n_words AS len, 'full' AS kind, t.token AS word, l.name AS entity,
         NULL::VARCHAR[] AS cands
  FROM tokens t JOIN lexicon l ON l.book_id = t.book_id AND l.words[1] = t.token
  WHERE NOT l.is_alias AND l.n_words <= 3 AND t.toks[t.pos + 1 : t.pos + l.n_words] = l.words
),
alias_hits AS (
  SELECT t.line_id, t.book_id, t.pos, 1 AS len, 'alias' AS kind, t.token AS word,
         CASE WHEN len(c.candidates) = 1 THEN c.candidates[1] END AS entity, c.candidates AS cands
  FROM tokens t JOIN candidates c ON c.book_id = t.book_id AND c.alias = t.token
),
best AS (
  SELECT * FROM (SELECT * FROM full_hits UNION ALL SELECT * FROM alias_hits)
  QUALIFY row_number() OVER (PARTITION BY line_id, pos ORDER BY kind = 'alias', len DESC) = 1
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY pos) AS rn FROM best
),
walk AS (
  SELECT line_id, rn, pos + len AS next_free, TRUE AS taken FROM numbered WHERE rn = 1
  UNION ALL
  SELECT n.line_id, n.rn,
         CASE WHEN n.pos >= w.next_free THEN n.pos + n.len ELSE w.next_free END,
         n.pos >= w.next_free
  FROM walk w JOIN numbered n ON n.line_id = w.line_id AND n.rn = w.rn + 1
),
accepted AS (
  SELECT n.line_id, n.book_id, n.pos, n.len, n.kind, n.word, n.entity, n.cands
  FROM numbered n JOIN walk w ON w.line_id = n.line_id AND w.rn = n.rn
  WHERE w.taken
),
credited AS (
  SELECT DISTINCT line_id, entity FROM accepted WHERE entity IS NOT NULL
),
ambiguous AS (
  SELECT a.line_id, a.pos, count(c.entity) AS present, min(c.entity) AS entity
  FROM (SELECT line_id, pos, unnest(cands) AS cand FROM accepted WHERE kind = 'alias' AND len(cands) > 1) a
  LEFT JOIN credited c ON c.line_id = a.line_id AND c.entity = a.cand
  GROUP BY a.line_id, a.pos
),
settled AS (
  SELECT a.line_id, a.book_id, a.pos, a.len, a.kind, a.word,
         CASE WHEN len(a.cands) > 1 THEN (CASE WHEN g.present = 1 THEN g.entity END) ELSE a.entity END AS entity,
         len(a.cands) AS n_candidates, g.present
  FROM accepted a LEFT JOIN ambiguous g ON g.line_id = a.line_id AND g.pos = a.pos
),
mentions AS (
  SELECT book_id, line_id, entity, count(*)::BIGINT AS n FROM settled WHERE entity IS NOT NULL
  GROUP BY book_id, line_id, entity
)"""

SCAN_PARAGRAPHS = f"""WITH {PARAGRAPHS}
SELECT line_id, book_id, file_path, line_no, text, loaded_at FROM paragraphs"""

SCAN_DICTIONARY = f"""WITH {NAMES}
SELECT book_id, name, words FROM names"""

CLASSIFY_NAMES = f"""WITH {LEXICON}
SELECT book_id, name, n_words, is_alias FROM lexicon"""

ALIAS_CANDIDATES = f"""WITH {LEXICON}
SELECT book_id, alias, candidates, CAST(len(candidates) AS INTEGER) AS n_candidates FROM candidates"""

DICTIONARY_REPORT = rf"""WITH {LEXICON},
raw AS (
  SELECT book_id, count(*)::BIGINT AS raw,
         count(*) FILTER (WHERE name IS NULL OR regexp_full_match(name, '{WS}*'))::BIGINT AS blank
  FROM name_entries GROUP BY book_id
),
counts AS (
  SELECT book_id, count(*) AS names, count(*) FILTER (WHERE NOT is_alias) AS full_names,
         count(*) FILTER (WHERE is_alias) AS aliases,
         count(*) FILTER (WHERE NOT is_alias AND (n_words >= 4
             OR NOT list_bool_and(list_transform(words, lambda w: regexp_full_match(w, '[A-Za-z-]+'))))) AS unmatchable
  FROM lexicon GROUP BY book_id
),
amb AS (SELECT book_id, count(*) AS ambiguous FROM candidates WHERE len(candidates) >= 2 GROUP BY book_id)
SELECT r.book_id, r.raw, r.blank, coalesce(c.names, 0)::BIGINT AS names,
       coalesce(c.full_names, 0)::BIGINT AS full_names, coalesce(c.aliases, 0)::BIGINT AS aliases,
       coalesce(a.ambiguous, 0)::BIGINT AS ambiguous, coalesce(c.unmatchable, 0)::BIGINT AS unmatchable
FROM raw r LEFT JOIN counts c USING (book_id) LEFT JOIN amb a USING (book_id)"""

TOKENIZE = f"""WITH {TOKENS.strip()}
SELECT line_id, pos, token FROM tokens"""

EXTRACT_MENTIONS_JOB = f"""{MATCHES}
SELECT book_id, line_id, entity, n FROM mentions"""

MATCH_FULL_NAMES = f"""{MATCHES}
SELECT line_id, CAST(pos AS INTEGER) AS pos, CAST(len AS INTEGER) AS len, entity FROM settled WHERE kind = 'full'"""

RESOLVE_UNIQUE_ALIASES = f"""{MATCHES}
SELECT line_id, CAST(pos AS INTEGER) AS pos, word AS alias, entity
FROM settled WHERE kind = 'alias' AND n_candidates = 1"""

RESOLVE_AMBIGUOUS_ALIASES = f"""{MATCHES}
SELECT line_id, CAST(pos AS INTEGER) AS pos, word AS alias, entity
FROM settled WHERE kind = 'alias' AND n_candidates > 1 AND entity IS NOT NULL"""

DROPPED_ALIASES = f"""{MATCHES}
SELECT line_id, CAST(pos AS INTEGER) AS pos, word AS alias, CAST(present AS INTEGER) AS present
FROM settled WHERE kind = 'alias' AND n_candidates > 1 AND entity IS NULL"""

BOOK_MENTION_TOTALS = f"""{MATCHES}
SELECT book_id, entity, sum(n)::BIGINT AS mentions, count(DISTINCT line_id)::BIGINT AS paragraphs
FROM mentions GROUP BY book_id, entity"""

CHAPTER_MENTIONS = f"""{MATCHES}
SELECT m.book_id, p.file_path, m.entity, sum(m.n)::BIGINT AS mentions, CAST(min(p.line_no) AS INTEGER) AS first_line
FROM mentions m JOIN paragraphs p USING (line_id)
GROUP BY m.book_id, p.file_path, m.entity"""

DAILY_MENTIONS = f"""{MATCHES}
SELECT CAST(timezone('UTC', p.loaded_at) AS DATE) AS day, m.book_id, m.entity,
       sum(m.n)::BIGINT AS mentions, count(DISTINCT m.line_id)::BIGINT AS paragraphs
FROM mentions m JOIN paragraphs p USING (line_id)
GROUP BY 1, 2, 3"""

MENTION_DENSITY_BY_BOOK = f"""{MATCHES},
per_line AS (SELECT line_id, sum(n) AS m FROM mentions GROUP BY line_id),
words AS (SELECT line_id, book_id, len(raw) AS words FROM pieces)
SELECT w.book_id, count(*)::BIGINT AS paragraphs, count(p.m)::BIGINT AS with_mentions,
       sum(w.words)::BIGINT AS words, coalesce(sum(p.m), 0)::BIGINT AS mentions,
       CASE WHEN sum(w.words) = 0 THEN NULL
            ELSE 1000.0::DOUBLE * coalesce(sum(p.m), 0)::DOUBLE / sum(w.words)::DOUBLE END AS per_thousand
FROM words w LEFT JOIN per_line p USING (line_id)
GROUP BY w.book_id"""

MENTIONS_ROUND_TRIP = f"""{MATCHES}
SELECT line_id, entity, n FROM mentions"""

PARAGRAPH_PAIRS = f"""{MATCHES}
SELECT a.line_id, a.book_id, a.entity AS src, b.entity AS dst, (2 * a.n * b.n)::BIGINT AS cnt
FROM mentions a JOIN mentions b ON a.line_id = b.line_id AND a.entity <> b.entity"""

# Per-book pair counts and weights from the mentions.
EDGES = f"""{MATCHES},
pairs AS (
  SELECT a.book_id, a.entity AS src, b.entity AS dst, sum(2 * a.n * b.n)::BIGINT AS cnt
  FROM mentions a JOIN mentions b ON a.line_id = b.line_id AND a.entity <> b.entity
  GROUP BY a.book_id, a.entity, b.entity
),
edges AS (
  SELECT book_id, src, dst, cnt,
         cnt::DOUBLE / (sum(cnt) OVER (PARTITION BY book_id, src))::DOUBLE AS weight
  FROM pairs
)"""

GRAPH_BUILD_JOB = f"""{EDGES}
SELECT book_id, src, dst, cnt, weight FROM edges"""

OUT_STRENGTH = f"""{EDGES}
SELECT book_id, src AS vertex, sum(cnt)::BIGINT AS strength, count(DISTINCT dst)::BIGINT AS degree
FROM edges GROUP BY book_id, src"""

PAGERANK_INIT = f"""{EDGES},
v AS (SELECT DISTINCT book_id, src AS vertex FROM edges)
SELECT book_id, vertex, 1.0::DOUBLE / (count(*) OVER (PARTITION BY book_id))::DOUBLE AS rank,
       (count(*) OVER (PARTITION BY book_id))::BIGINT AS n_vertices
FROM v"""

# Exact distinct characters per collection; the query estimates them (within 5%).
DISTINCT_CHARACTERS = f"""{MATCHES}
SELECT b.collection, count(DISTINCT (m.book_id, m.entity))::BIGINT AS characters
FROM mentions m LEFT JOIN books b USING (book_id)
GROUP BY b.collection"""


def _label_rounds(rounds: int) -> str:
    """Unrolled synchronous label propagation over ``edges`` voting with ``cnt``:
    highest summed count wins, ties to the smallest label, no votes keeps the label."""
    steps = ["l0 AS MATERIALIZED (SELECT DISTINCT book_id, src AS id, src AS label FROM edges)"]
    for r in range(1, rounds + 1):
        steps.append(
            f"""l{r} AS MATERIALIZED (
  SELECT p.book_id, p.id, coalesce(b.label, p.label) AS label
  FROM l{r - 1} p LEFT JOIN (
    SELECT book_id, id, label FROM (
      SELECT e.book_id, e.src AS id, l.label, sum(e.cnt) AS score
      FROM edges e JOIN l{r - 1} l ON l.book_id = e.book_id AND l.id = e.dst
      GROUP BY e.book_id, e.src, l.label)
    QUALIFY row_number() OVER (PARTITION BY book_id, id ORDER BY score DESC, label) = 1
  ) b ON b.book_id = p.book_id AND b.id = p.id
)"""
        )
    return ",\n".join(steps)


BOOK_COMMUNITIES_JOB = f"""{EDGES},
{_label_rounds(5)}
SELECT book_id, id AS entity, label FROM l5"""

LABEL_HISTORY = f"""{EDGES},
{_label_rounds(5)}
{" UNION ALL ".join(f"SELECT book_id, id AS entity, CAST({r} AS INTEGER) AS round, label FROM l{r}" for r in range(6))}"""

COMMUNITY_SIZES = f"""{EDGES},
{_label_rounds(5)}
SELECT book_id, label, count(*)::BIGINT AS size, list_sort(list(id)) AS members FROM l5 GROUP BY book_id, label"""

ADJACENCY_LISTS = f"""{EDGES}
SELECT book_id, src, list_sort(list({{'id': dst, 'weight': weight}})) AS neighbors, CAST(count(*) AS INTEGER) AS n_neighbors
FROM edges GROUP BY book_id, src"""

LABELLED_GRAPH = f"""{EDGES},
{_label_rounds(5)},
incoming AS (
  SELECT book_id, dst AS entity, list_sort(list({{'id': src, 'weight': weight}})) AS incoming FROM edges GROUP BY 1, 2
)
SELECT l.book_id, l.id AS entity, l.label,
       coalesce(i.incoming, []::STRUCT(id VARCHAR, weight DOUBLE)[]) AS incoming
FROM l5 l LEFT JOIN incoming i ON i.book_id = l.book_id AND i.entity = l.id"""

MENTION_MAPS = f"""{MATCHES}
SELECT line_id, book_id, map_from_entries(list({{'k': entity, 'v': n}})) AS mentions,
       CAST(count(*) AS INTEGER) AS size, sum(n)::BIGINT AS total
FROM mentions GROUP BY line_id, book_id"""

NAME_LIST_REFRESH = EXTRACT_MENTIONS_JOB

STREAMING_MENTION_TOTALS = BOOK_MENTION_TOTALS

PAIR_COUNTS = f"""{EDGES}
SELECT book_id, src, dst, cnt FROM edges"""

CORPUS_REFRESH_JOB = f"""{EDGES},
g AS (SELECT book_id, count(DISTINCT src)::BIGINT AS vertices, count(*)::BIGINT AS edges FROM edges GROUP BY book_id),
p AS (SELECT book_id, count(DISTINCT line_id)::BIGINT AS paragraphs FROM mentions GROUP BY book_id)
SELECT p.book_id, coalesce(g.vertices, 0)::BIGINT AS vertices, coalesce(g.edges, 0)::BIGINT AS edges, p.paragraphs
FROM p LEFT JOIN g USING (book_id)"""

STATEMENTS = {
    "scan_paragraphs": SCAN_PARAGRAPHS,
    "scan_dictionary": SCAN_DICTIONARY,
    "classify_names": CLASSIFY_NAMES,
    "alias_candidates": ALIAS_CANDIDATES,
    "dictionary_report": DICTIONARY_REPORT,
    "tokenize": TOKENIZE,
    "extract_mentions_job": EXTRACT_MENTIONS_JOB,
    "match_full_names": MATCH_FULL_NAMES,
    "resolve_unique_aliases": RESOLVE_UNIQUE_ALIASES,
    "resolve_ambiguous_aliases": RESOLVE_AMBIGUOUS_ALIASES,
    "dropped_aliases": DROPPED_ALIASES,
    "book_mention_totals": BOOK_MENTION_TOTALS,
    "chapter_mentions": CHAPTER_MENTIONS,
    "daily_mentions": DAILY_MENTIONS,
    "mention_density_by_book": MENTION_DENSITY_BY_BOOK,
    "mentions_round_trip": MENTIONS_ROUND_TRIP,
    "paragraph_pairs": PARAGRAPH_PAIRS,
    "graph_build_job": GRAPH_BUILD_JOB,
    "out_strength": OUT_STRENGTH,
    "pagerank_init": PAGERANK_INIT,
    "book_communities_job": BOOK_COMMUNITIES_JOB,
    "label_history": LABEL_HISTORY,
    "community_sizes": COMMUNITY_SIZES,
    "adjacency_lists": ADJACENCY_LISTS,
    "labelled_graph": LABELLED_GRAPH,
    "mention_maps": MENTION_MAPS,
    "name_list_refresh": NAME_LIST_REFRESH,
    "streaming_mention_totals": STREAMING_MENTION_TOTALS,
    "pair_counts_upsert": PAIR_COUNTS,
    "streaming_pair_counts": PAIR_COUNTS,
    "corpus_refresh_job": CORPUS_REFRESH_JOB,
}
