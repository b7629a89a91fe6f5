"""Quality rules: text statistics and robust outlier tests on them.

Fixed rules reject texts with few words or much repetition. For the rest, each
language and source has a centre and a scatter of its own, estimated from the
half to three quarters of its texts that lie closest together (the minimum
covariance determinant), so junk does not widen what counts as usual. Texts far
from the centre by Mahalanobis distance are rejected. Each estimate is a mean of a group's
own and of its language's, which in turn is one with that of all texts. The more texts a
group has, the more its own weighs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.batches import numbered
from telemetra.operators.rows import materialize
from telemetra.sources.files import table_path

SPACES = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
FEWEST_WORDS, REPEATED_SHARE = 50, 0.5

#: What is compared, each with the spread that even the most uniform source is granted.
VECTOR = {
    "ln(greatest(word_chars, 1) / greatest(n_words, 1))": 0.1,
    "ln(1 + 20 * n_symbols / greatest(n_words, 1))": 0.25,
    "sqrt(n_dup_lines / (1 + n_lines))": 0.15,
    "sqrt(n_repeat_words / greatest(n_words, 1))": 0.15,
}
CORE_SHARE, STEPS = 0.75, 3
#: So many texts of its own weigh as much as the estimate of the level above.
EQUAL_TEXTS = 20
#: Entries of a quantile sketch, whose error in rank is one in as many.
SKETCH = 1000
#: Largest number of estimates that is sent to every task instead of joined by a shuffle.
BROADCAST_GROUPS = 100_000
#: Median and rejection bound of the squared distance: chi-square with four degrees of freedom.
USUAL_DISTANCE, LARGEST_DISTANCE = 3.357, 60.0


def once(table: DataFrame, name: str, value: str) -> DataFrame:
    """``table`` with a column that is computed once for each row, however often lambdas refer to it."""
    return table.select("*", F.explode(F.array(F.expr(value))).alias(name))


def text_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    Texts are read whole, however long; an empty table gives an empty one.

    Words are runs of anything but ASCII white space. n_dup_lines counts lines that
    equal an earlier one, n_repeat_words the words inside three-word windows that occur
    twice or more. A null or empty text has 0 of each. Input columns of these names are
    replaced, all others are kept.
    """
    results = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    documents, names, (text,) = numbered(documents, results, text)
    table = documents.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    table = once(table, "_words", f"filter(split(_text, r'{SPACES}+'), w -> w != '')")
    table = once(table, "_lines", f"filter(split(_text, '\\n'), l -> l rlike r'[^\\x20\\x09-\\x0D]')")
    table = once(table, "_windows", """array_sort(transform(slice(_words, 3, size(_words)),
        (w, i) -> struct(xxhash64(get(_words, i), get(_words, i + 1), w) as hash, i as at)))""")
    repeated = """array_sort(transform(filter(_windows, (w, i) -> w.hash <=> get(_windows, i - 1).hash
        or w.hash <=> get(_windows, i + 1).hash), w -> w.at))"""
    covered = f"""aggregate({repeated}, struct(0L as words, -3 as last),
        (sum, at) -> struct(sum.words + least(3, at - sum.last) as words, at as last), sum -> sum.words)"""
    return table.select(
        *documents.columns,
        F.size("_words").cast("long").alias("n_words"),
        F.expr("aggregate(_words, 0L, (sum, w) -> sum + char_length(w))").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr(covered).alias("n_repeat_words")).toDF(*names, *results)


def cholesky(scatter: dict[tuple[int, int], Column], size: int) -> dict[tuple[int, int], Column]:
    """The lower triangular root of a symmetric matrix of columns."""
    root: dict[tuple[int, int], Column] = {}
    for i in range(size):
        for j in range(i + 1):
            rest = scatter[i, j]
            for k in range(j):
                rest = rest - root[i, k] * root[j, k]
            root[i, j] = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / root[j, j]
    return root


def distance(size: int) -> Column:
    """Squared Mahalanobis distance of x0.. from the centre m0.. under the triangular root l00.. ."""
    scaled: list[Column] = []
    for i in range(size):
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * scaled[j]
        scaled.append(rest / F.col(f"l{i}{i}"))
    return sum((z * z for z in scaled[1:]), scaled[0] * scaled[0])


def small(table: DataFrame) -> DataFrame:
    """A stored table, marked to be sent to all tasks if it has few enough rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_GROUPS else table


def robust_estimates(vectors: DataFrame, group: list[str], spreads: list[float]) -> DataFrame:
    """For each group the centre (m0..), the core's covariance (c00..), its size and its median distance.

    Starts from medians and absolute deviations; each step keeps the texts closest to
    the last estimate and takes their mean and covariance, which can only shrink the
    covariance's determinant. What is joined to the texts has one row for each group.
    """
    size = len(spreads)
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    middle = lambda column, share=0.5: F.percentile_approx(column, share, SKETCH)
    medians = materialize(vectors.groupBy(*group).agg(*[middle(f"x{i}").alias(f"m{i}") for i in range(size)]))
    near = vectors.join(small(medians), group).groupBy(*group).agg(
        *[F.first(f"m{i}").alias(f"m{i}") for i in range(size)],
        *[middle(F.abs(F.col(f"x{i}") - F.col(f"m{i}"))).alias(f"d{i}") for i in range(size)])
    estimates = materialize(near.select(*group, *[f"m{i}" for i in range(size)], *[
        (F.lit(0.0) if i != j else F.pow(1.4826 * F.col(f"d{i}"), 2)).alias(f"c{i}{j}") for i, j in pairs]))
    for _ in range(STEPS):
        far = vectors.join(small(with_root(estimates, spreads)), group).select(
            *group, *[f"x{i}" for i in range(size)], distance(size).alias("_d"))
        core = materialize(far.groupBy(*group).agg(middle("_d", CORE_SHARE).alias("_core")))
        estimates = materialize(far.join(small(core), group).where("_d <= _core").groupBy(*group).agg(
            *[F.avg(f"x{i}").alias(f"m{i}") for i in range(size)],
            *[F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i, j in pairs]))
    usual = vectors.join(small(with_root(estimates, spreads)), group).groupBy(*group).agg(
        F.count("*").alias("texts"), middle(distance(size)).alias("usual"))
    return materialize(estimates.join(usual, group))


def with_root(estimates: DataFrame, spreads: list[float]) -> DataFrame:
    """Estimates with the triangular root (l00..) of their covariance, widened by the granted ``spreads``."""
    size = len(spreads)
    scatter = {(i, j): F.col(f"c{i}{j}") + (spreads[i] ** 2 if i == j else 0.0) for i in range(size) for j in range(i + 1)}
    return estimates.select("*", *[column.alias(f"l{i}{j}") for (i, j), column in cholesky(scatter, size).items()])


def usual_texts(vectors: DataFrame, spreads: list[float]) -> DataFrame:
    """The estimate for every language and source (lang, source) of ``vectors``, each drawn to the levels above."""
    levels = F.explode(F.array(*[F.struct(F.lit(n).alias("level"), lang.alias("lang"), source.alias("source")) for n, (lang, source)
                                 in enumerate([(F.lit(""), F.lit("")), (F.col("lang"), F.lit("")), (F.col("lang"), F.col("source"))])]))
    numbers = [f"x{i}" for i in range(len(spreads))]
    estimates = robust_estimates(vectors.select(levels.alias("_group"), *numbers).select("_group.*", *numbers),
                                 ["level", "lang", "source"], spreads)
    values = [c for c in estimates.columns if c[0] in "mc" or c == "usual"]

    def drawn(own: DataFrame, above: DataFrame, keys: list[str]) -> DataFrame:
        weight = F.pow("texts", 2) / (F.pow("texts", 2) + EQUAL_TEXTS**2)  # few texts can't tell their own junk
        above = above.select(*keys, *[F.col(v).alias(f"_{v}") for v in values])
        return own.join(above, keys).select("lang", "source", "texts", F.lit(0).alias("top"), *[
            (weight * F.col(v) + (1 - weight) * F.col(f"_{v}")).alias(v) for v in values])

    whole, languages, sources = (estimates.where(F.col("level") == n).withColumn("top", F.lit(0)) for n in range(3))
    return materialize(drawn(sources, drawn(languages, whole, ["top"]), ["lang"]))


def judge(measured: DataFrame, language: str = "lang", source: str = "source") -> DataFrame:
    """Texts with statistics, plus base_failed, ``distance`` from their language and source, and ``kept``.

    ``measured`` is read twice: once for the estimates, which need only its numbers, and once for the
    verdicts, so texts in it are neither stored nor exchanged. A null language or source is a value of its own.
    Repeated rows are judged alike, and an empty table gives an empty one. Input columns named base_failed,
    distance or kept are replaced; all others are kept.
    """
    size, own = len(VECTOR), [c for c in measured.columns if c.lower() not in ("base_failed", "distance", "kept")]
    table = measured.select(
        F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in own]).alias("row"),
        F.coalesce(F.col(language).cast("string"), F.lit("")).alias("lang"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
        F.expr(f"n_words < {FEWEST_WORDS} or n_repeat_words > {REPEATED_SHARE} * n_words").alias("base_failed"),
        *[F.expr(value).cast("double").alias(f"x{i}") for i, value in enumerate(VECTOR)])
    vectors = materialize(table.where("not base_failed").select("lang", "source", *[f"x{i}" for i in range(size)]))
    spreads = list(VECTOR.values())
    estimates = small(materialize(with_root(usual_texts(vectors, spreads), spreads).drop("texts", "top")))
    scaled = distance(size) * F.least(F.lit(1.0), USUAL_DISTANCE / F.greatest("usual", F.lit(1e-9)))
    judged = table.join(estimates, ["lang", "source"], "left").select("row", "base_failed", scaled.alias("distance"))
    kept = ~F.col("base_failed") & (F.col("distance") <= LARGEST_DISTANCE)
    return judged.select("row.*", "base_failed", "distance", kept.alias("kept"))


def judged_documents(spark, tables_dir: str) -> DataFrame:
    """The statistics of every document and whether it passes the quality rules."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "lang", "source", "text")
    return judge(materialize(text_statistics(documents).drop("text"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "distance")
