"""charweave: character co-occurrence graphs from book text, built on Spark.

The library turns book lines and per-book character name lists into mention
tables, weighted co-occurrence graphs, weighted PageRank rankings and label
propagation communities.  Every step is a DataFrame-to-DataFrame function made
of built-in Spark expressions, so Catalyst plans, prunes and distributes the
work; the graph steps also run on any table of groups and items (orders and
parts, for instance).

Subpackages:

* ``sources``   - readers and writers: the parquet inputs and the line formats
                  (mention lists, pair counts, adjacency lists, rank state,
                  labelled graphs, rankings).
* ``functions`` - column expressions shared by the operators (tokenising,
                  parsing numbers and list items).
* ``operators`` - the relational building blocks: dictionary, matching, graph
                  construction, PageRank, label propagation.
* ``plans``     - end-to-end jobs and reports that read the input tables and
                  chain the operators.
* ``streaming`` - Structured Streaming versions of the mention and pair totals.
"""

__version__ = "0.1.0"
