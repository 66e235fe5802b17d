"""Relational building blocks: dictionary, matching, graph, PageRank, communities."""
