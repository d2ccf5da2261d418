"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Each text becomes a vector of transformed statistics (word length, symbols,
repeated lines, repeated passages). For every language and source the minimum
covariance determinant (MCD) estimate gives the centre and scatter of the
ordinary documents, and a document too far from them by Mahalanobis distance is
rejected. The estimate comes from concentration steps: keep the nearest three
quarters of a group, take their mean and covariance, and repeat until the group's
determinant stops falling. A step is two aggregations over one narrow stored
table for all groups at once; a large source combines before the shuffle.

A source with few documents says little about what is ordinary there, so its
estimate is mixed with its language's, and that one with the whole corpus's, each
by a weight that grows smoothly with the number of documents.

Everything here is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.store import read_table, stored

SPACE = r"' \t\n\u000b\u000c\r'"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Statistic of the vector and the least deviation that counts as spread. The floors
# keep statistics that are zero in most documents from making the scatter singular.
STATISTICS = {
    "word_length": ("ln((word_chars + 150) / (n_words + 25))", 0.03),
    "symbols": ("ln(1 + 100 * n_symbols / n_words)", 0.5),
    "repeated_lines": ("ln(1 + 100 * n_dup_lines / n_words)", 0.5),
    "repeated_words": ("ln(1 + 100 * n_repeat_words / n_words)", 0.7),
}
NAMES = list(STATISTICS)
COVERAGE = 0.75
# Makes the scatter of the nearest 75% of normal rows in four dimensions unbiased.
CONSISTENCY = 1.49
MAX_DISTANCE = 45.0
# Documents at which a group's own estimate and that of the wider group weigh the same.
HALF_WEIGHT = 100
LEVELS = ("site", "lang", "all")
PAIRS = [(i, j) for i in range(len(STATISTICS)) for j in range(i + 1)]


def text_statistics(docs: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of each whole text.

    Words are runs of characters other than ASCII white space. ``n_dup_lines``
    counts lines with a word that equal an earlier line, ``n_repeat_words`` the
    words inside five-word windows that occur twice or more in the text. A null
    text counts as empty. Windows are compared by 64-bit hashes.
    """
    whole = docs.select(*keys, F.expr("coalesce(text, '')").alias("_text"))
    split = whole.select(
        *keys, F.expr(f"char_length(translate(_text, {SPACE}, ''))").cast("long").alias("word_chars"),
        F.expr(f"char_length(_text) - char_length(translate(_text, '{SYMBOLS}', ''))").cast("long").alias("n_symbols"),
        F.expr(f"filter(split(_text, '\\n', -1), x -> btrim(x, {SPACE}) != '')").alias("_lines"),
        F.expr(rf"if(btrim(_text, {SPACE}) = '', array(), split(btrim(_text, {SPACE}), '[\\x20\\x09-\\x0D]+'))").alias("_words"))
    hashed = split.select(
        *keys, "word_chars", "n_symbols", F.expr("size(_lines) - size(array_distinct(_lines))").cast("long").alias("n_dup_lines"),
        F.size("_words").cast("long").alias("n_words"), F.expr("transform(_words, w -> xxhash64(w))").alias("_hashes"))
    window = ", ".join(f"get(_hashes, i + {k})" for k in range(WINDOW))
    windows = hashed.select("*", F.expr(
        f"if(n_words < {WINDOW}, array(), transform(sequence(0, size(_hashes) - {WINDOW}), i -> xxhash64({window})))").alias("_windows"))
    # Equal windows are neighbours once sorted; each adds the words that no earlier one covers.
    repeated = f"""
        aggregate(
          array_sort(transform(
            transform(array(array_sort(transform(_windows, (w, i) -> struct(w, i)))), s ->
              filter(transform(s, (x, j) -> if(x.w = get(s, j - 1).w or x.w = get(s, j + 1).w, x.i, -1)), i -> i >= 0))[0],
            i -> i)),
          struct(0L as words, 0 as covered),
          (a, i) -> struct(a.words + least({WINDOW}, i + {WINDOW} - a.covered) as words, i + {WINDOW} as covered)).words"""
    return windows.select(
        *keys, "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.expr(f"if(size(array_distinct(_windows)) = size(_windows), 0L, {repeated})").alias("n_repeat_words"))


def distance(names: list[str] = NAMES) -> Column:
    """Squared Mahalanobis distance from columns ``m_<a>`` (centre) and ``l_<i>_<j>`` (Cholesky factor)."""
    steps: list[Column] = []
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"m_{a}")
        for j, step in enumerate(steps):
            rest = rest - F.col(f"l_{i}_{j}") * step
        steps.append(rest / F.col(f"l_{i}_{i}"))
    return sum((s * s for s in steps[1:]), steps[0] * steps[0])


def factored(estimates: DataFrame, names: list[str] = NAMES) -> DataFrame:
    """Adds the Cholesky factor of covariances ``c_<i>_<j>`` and the log determinant."""
    for j in range(len(names)):
        square = F.col(f"c_{j}_{j}")
        for k in range(j):
            square = square - F.col(f"l_{j}_{k}") * F.col(f"l_{j}_{k}")
        # The floor on the diagonal keeps the square positive; this guards its rounding.
        estimates = estimates.withColumn(f"l_{j}_{j}", F.sqrt(F.greatest(square, F.lit(1e-9))))
        for i in range(j + 1, len(names)):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            estimates = estimates.withColumn(f"l_{i}_{j}", rest / F.col(f"l_{j}_{j}"))
    log_det = sum((2 * F.ln(f"l_{j}_{j}") for j in range(1, len(names))), 2 * F.ln("l_0_0"))
    return estimates.withColumn("log_det", log_det)


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """MCD centre ``m_*``, covariance ``c_*`` and number of rows ``n`` per ``_group`` of stored ``vectors``.

    Each group takes steps until its own determinant falls no further. Quantiles are
    taken over values rounded to hundredths, which bounds the memory of a group and
    makes results independent of the order of rows.
    """
    floors = [floor ** 2 for _, floor in STATISTICS.values()]
    quartiles = vectors.groupBy("_group").agg(
        F.count("*").alias("n"), *[F.expr(f"percentile(round({a}, 2), array(0.25, 0.5, 0.75))").alias(a) for a in NAMES])
    start = quartiles.select("_group", "n", *[F.col(a)[1].alias(f"m_{a}") for a in NAMES], *[
        (F.pow((F.col(a)[2] - F.col(a)[0]) / 1.349, 2) + floors[i] if i == j else F.lit(0.0)).alias(f"c_{i}_{j}")
        for i, a in enumerate(NAMES) for j in range(i + 1)])
    # The spread of quartiles is no covariance of a subset, so its determinant is no bound.
    moving = stored(factored(start).withColumn("log_det", F.lit(float("inf"))), "mcd")
    settled = []
    while not moving.isEmpty():
        near = vectors.join(moving, "_group").select("_group", *NAMES, F.round(F.ln(distance() + 1e-6), 2).alias("_d"))
        limits = stored(near.groupBy("_group").agg(F.expr(f"percentile(_d, {COVERAGE})").alias("_limit")), "mcd-limits")
        nearest = near.join(limits, "_group").where("_d <= _limit")
        moments = nearest.groupBy("_group").agg(*[F.avg(a).alias(f"m_{a}") for a in NAMES], *[
            (F.covar_pop(NAMES[i], NAMES[j]) * CONSISTENCY + (floors[i] if i == j else 0.0)).alias(f"c_{i}_{j}") for i, j in PAIRS])
        before = moving.select("_group", "n", F.col("log_det").alias("_before"))
        stepped = stored(factored(moments.join(before, "_group")), "mcd")
        falls = F.col("log_det") < F.col("_before") - 0.01
        settled.append(stepped.where(~falls).drop("_before"))
        moving = stepped.where(falls).drop("_before")
    found = settled[0] if settled else moving
    for more in settled[1:]:
        found = found.unionByName(more)
    return found.select("_group", "n", *[f"m_{a}" for a in NAMES], *[f"c_{i}_{j}" for i, j in PAIRS])


def mixed_with(own: DataFrame, wider: DataFrame, link: str) -> DataFrame:
    """Estimates ``own`` mixed with those of the ``wider`` group that column ``link`` names.

    The mean and covariance of a mixture of both, weighed by the number of documents.
    """
    prefixed = wider.select(F.col("_group").alias(link), *[F.col(c).alias(f"w_{c}") for c in wider.columns if c[:2] in ("m_", "c_")])
    w = F.col("n") / (F.col("n") + HALF_WEIGHT)
    apart = [F.col(f"m_{a}") - F.col(f"w_m_{a}") for a in NAMES]
    return own.join(prefixed, link).select(
        "_group", *[c for c in own.columns if c in LEVELS], "n",
        *[(w * F.col(f"m_{a}") + (1 - w) * F.col(f"w_m_{a}")).alias(f"m_{a}") for a in NAMES],
        *[(w * F.col(f"c_{i}_{j}") + (1 - w) * F.col(f"w_c_{i}_{j}") + w * (1 - w) * apart[i] * apart[j]).alias(f"c_{i}_{j}")
          for i, j in PAIRS])


def site_estimates(vectors: DataFrame) -> DataFrame:
    """Centre and Cholesky factor for each ``site`` of stored ``vectors`` (with ``site, lang, all``)."""
    levels = vectors.select(F.explode(F.array(*LEVELS)).alias("_group"), *NAMES)
    found = stored(robust_estimates(stored(levels, "mcd-levels")), "mcd-estimates")
    groups = stored(vectors.select(*LEVELS).distinct(), "mcd-groups")
    whole = found.join(groups.select(F.col("all").alias("_group")).distinct(), "_group")
    langs = mixed_with(found.join(groups.select(F.col("lang").alias("_group"), "all").distinct(), "_group"), whole, "all")
    sites = mixed_with(found.join(groups.select(F.col("site").alias("_group"), "lang"), "_group"), stored(langs, "mcd-langs"), "lang")
    return stored(factored(stored(sites, "mcd-sites")), "mcd-factors").withColumnRenamed("_group", "site").select("site", *[f"m_{a}" for a in NAMES], *[f"l_{i}_{j}" for i, j in PAIRS])


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """``doc_id``, the statistics, ``base_failed``, ``distance`` and ``kept`` for each row of ``docs``.

    ``base_failed``: fewer than ten words, or over 20% of the words in repeated
    windows. Those documents take no part in the estimates and have no distance.
    Null languages and sources are groups of their own.
    """
    failed = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    stats = stored(text_statistics(docs, ["doc_id", "lang", "source"]).withColumn("base_failed", F.expr(failed)), "text-statistics")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    lang, source = "isnull(lang), lang", "isnull(source), source"
    vectors = stored(stats.where("not base_failed").select(
        *columns, F.expr(f"xxhash64('site', {lang}, {source})").alias("site"), F.expr(f"xxhash64('lang', {lang})").alias("lang"),
        F.lit(0).cast("long").alias("all"), *[F.expr(e).alias(a) for a, (e, _) in STATISTICS.items()]), "text-vectors")
    judged = (vectors.join(site_estimates(vectors), "site").select(*columns, distance().alias("distance"))
              .withColumn("kept", F.col("distance") <= MAX_DISTANCE))
    rejected = stats.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return judged.unionByName(rejected)


def quality_verdicts_table(spark: SparkSession, root: str) -> DataFrame:
    return quality_verdicts(read_table(spark, root, "documents"))
