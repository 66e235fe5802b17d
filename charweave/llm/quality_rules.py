"""Quality rules whose cut-offs limit, with proof, how many good documents they reject.

Every document gets a few counts.  A rule rejects documents in which one ratio of
those counts is unusually high: as high in few documents of the whole corpus.  A
document's score is the smallest such number over all rules, so a single cut-off
serves them together.  It comes from documents labelled good: in each stratum (a
language), the exact binomial tail tells how many of the ``n`` labelled good documents
may lie below the cut-off so that the true share below it stays within the limit.  The
cut-off is then an order statistic of the sample, so one binomial bound covers every
possible cut-off, and the error probability is divided by the number of strata tested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from charweave.session import broadcast_if_small, cut_lineage
from charweave.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]"
SPACES = " \t\n\x0b\x0c\r"
MIN_WORDS = 50
# Each rule's ratio, as a function of the counts.
RULES = {
    "symbols": "try_divide(n_symbols, n_words)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "word_length": "try_divide(word_chars, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
}
# Ratios that differ by less than about a thousandth of their size count as equal.  Ratios of
# counts lie between 2^-31 and 2^31, so a rule has at most 43,000 steps.
STEPS = 1000


def _removed(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _repeated_places(keys: Column) -> Column:
    """Places, ascending, of the windows whose hash occurs twice; ``keys`` are sorted pairs of hash and place."""

    def same(x: Column, other: Column) -> Column:
        return F.coalesce(x["hash"] == other["hash"], F.lit(False))

    found = F.filter(keys, lambda x, i: same(x, F.get(keys, i - 1)) | same(x, F.get(keys, i + 1)))
    return F.sort_array(F.transform(found, lambda x: x["place"]))


def document_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of each whole text: id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``,
    ``n_lines``, ``n_dup_lines`` and ``n_repeat_words`` (long).

    Words are runs without ASCII white space.  ``n_repeat_words`` counts the words inside
    three-word windows that the text holds more than once.  Everything is computed within
    the row, so no word is ever shuffled.  Null texts have no words.

    Windows are compared by 64-bit hashes: even in a text of ten million words, a false repeat
    is expected once in several hundred thousand such texts.
    """
    text = F.btrim(F.coalesce(F.col(text_col), F.lit("")), F.lit(SPACES))
    lines = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    # Each step refers to the arrays of the one before more than once, so they are built once.
    step = docs.select(
        F.col(id_col),
        F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, SPACE + "+")).alias("words"),
        lines.alias("lines"),
        _removed(text, r"[#*$%&|<>]").alias("n_symbols"),
        _removed(text, r"\p{Lu}").alias("n_capitals"),
    )
    step = step.select(
        id_col,
        "n_symbols",
        "n_capitals",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines"]
    hashes = F.col("hashes")

    def key(x: Column, i: Column) -> Column:
        return F.struct(F.xxhash64(x, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("hash"), i.alias("place"))

    step = step.select(
        id_col,
        *counts,
        F.sort_array(F.transform(F.slice(hashes, 1, F.greatest(F.col("n_words") - 2, F.lit(0))), key)).alias("keys"),
    )
    step = step.select(id_col, *counts, _repeated_places(F.col("keys")).alias("places"))
    places = F.col("places")
    covered = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))).cast("long"))
    return step.select(
        id_col,
        *[F.col(c).cast("long").alias(c) for c in counts],
        F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """Fewer than 50 words, or over half of the words in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def allowed_rejections(n: Column, limit: float, error: Column) -> Column:
    """The largest ``k`` for which ``P(Binomial(n, limit) <= k) <= error``; -1 if there is none.

    Terms are summed from where the lower tail is still below the smallest double
    (Chernoff's bound), so long samples need about ``sqrt(n)`` terms.
    """
    mean = n * F.lit(limit)
    # log C(n, i) by Stirling's series, exact to 1e-12 beyond 8 and by products below.
    def log_factorial(x: Column) -> Column:
        y = x + 8.0
        series = (y + 0.5) * F.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y * y * y)
        series = series + 1 / (1260 * F.pow(y, F.lit(5.0)))
        product = F.lit(1.0)
        for j in range(1, 9):
            product = product * (x + float(j))
        return series - F.log(product)

    def log_term(i: Column) -> Column:
        i = i.cast("double")
        choose = log_factorial(n.cast("double")) - log_factorial(i) - log_factorial(n - i)
        return choose + i * F.log(F.lit(limit)) + (n - i) * F.log(F.lit(1 - limit))

    first = F.greatest(F.lit(0), F.floor(mean - F.sqrt(1400 * mean))).cast("long")
    start = F.struct(F.lit(0.0).alias("sum"), (first - 1).alias("k"))

    def add(acc: Column, i: Column) -> Column:
        total = acc["sum"] + F.exp(log_term(i))
        return F.struct(total.alias("sum"), F.when(total <= error, i).otherwise(acc["k"]).alias("k"))

    return F.aggregate(F.sequence(first, F.ceil(mean).cast("long")), start, add, lambda acc: acc["k"])


def _ratio_step(expression: str) -> Column:
    """The ratio's logarithm in whole steps; zero and missing ratios are the lowest."""
    return F.coalesce(F.floor(F.ln(F.expr(expression)) * STEPS), F.lit(-(2**31))).cast("int")


def with_ranks(counts: DataFrame) -> DataFrame:
    """``counts`` with ``ranks``: for each rule, how many documents have a ratio at least as high.

    Labels play no part in it.  Documents that fail the base rules are not counted.
    """
    ratios = F.create_map(*[x for name, e in RULES.items() for x in (F.lit(name), _ratio_step(e))])
    # Only one row per rule and step is left for the window.
    counted = counts.where(~base_failed()).select(F.explode(ratios).alias("rule", "step")).groupBy("rule", "step").agg(F.count("*").alias("n"))
    above = Window.partitionBy("rule").orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    ranks = cut_lineage(counted.select("rule", "step", F.sum("n").over(above).alias("rank")))
    ranked = counts
    for name, ratio in RULES.items():
        of_rule = ranks.where(F.col("rule") == name).select(F.col("step").alias("_step"), F.col("rank").alias(f"_{name}"))
        ranked = ranked.join(F.broadcast(of_rule), _ratio_step(ratio) == F.col("_step"), "left").drop("_step")
    return ranked.select(*counts.columns, F.struct(*[F.col(f"_{name}").alias(name) for name in RULES]).alias("ranks"))


def score_cutoffs(good: DataFrame, stratum: str, false_rejections: float = 0.05, error: float = 0.05) -> DataFrame:
    """Per stratum, the lowest rank under any rule that a document may have: ``stratum``, ``cutoff``.

    ``good`` has the ``ranks`` of documents labelled good.  With probability ``1 - error``,
    no stratum loses more than the share ``false_rejections`` of its good documents to all
    rules together.  Strata with too few labels to prove that have no row.
    """
    score = F.least(*[F.col("ranks")[name] for name in RULES])
    # Scores are ranks of ratio steps, so their number is limited, too.
    counted = good.groupBy(F.col(stratum).alias("stratum"), score.alias("score")).agg(F.count("*").alias("n"))
    before = Window.partitionBy("stratum").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    total = counted.groupBy("stratum").agg(F.sum("n").alias("total"))
    tests = F.count("*").over(Window.partitionBy(F.lit(1)))
    allowed = total.withColumn("tests", tests).withColumn(
        "allowed", allowed_rejections(F.col("total"), false_rejections, F.lit(error) / F.col("tests"))
    )
    return (
        counted.withColumn("below", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .join(F.broadcast(allowed), "stratum")
        .where("below <= allowed")
        .groupBy("stratum")
        .agg(F.max("score").alias("cutoff"))
    )


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    false_rejections: float = 0.05,
    error: float = 0.05,
) -> DataFrame:
    """Counts and verdict of every document: the counts, ``base_failed``, ``failed_rules`` and ``kept``.

    ``docs`` has ``doc_id``, ``text`` and the stratum; ``labels`` has ``doc_id`` and
    ``quality`` (1: good).  A null stratum is one of its own.  Rows of equal ``doc_id`` are
    judged one by one; repeated labels of a document count once, conflicting ones as bad.
    Without labels only the base rules apply.  Null and empty texts fail the base rules.
    """
    name = F.coalesce(F.col(stratum).cast("string"), F.lit(""))
    counts = cut_lineage(document_counts(docs.select(F.struct("doc_id", name.alias("stratum")).alias("doc"), "text"), "doc"))
    counts = counts.select("doc.*", *counts.columns[1:])
    ranked = with_ranks(counts)
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    cutoffs = score_cutoffs(
        ranked.where(~base_failed()).join(good, "doc_id", "left_semi"), "stratum", false_rejections, error
    )
    failed = F.filter(F.array(*[F.when(F.col("ranks")[r] < F.col("cutoff"), r) for r in RULES]), lambda r: r.isNotNull())
    return (
        ranked.join(broadcast_if_small(cutoffs), "stratum", "left")
        .withColumn("base_failed", base_failed())
        .withColumn("failed_rules", F.when(F.col("base_failed"), F.array().cast("array<string>")).otherwise(failed))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("cutoff", "ranks", "stratum")
    )


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by rules calibrated on the labelled ones, language by language."""
    judged = judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "n_capitals", "failed_rules")
