"""Document quality from the text and the company it keeps (hierarchical empirical Bayes).

A logistic classifier judges each text by its statistics. Hosts get a posterior
quality rate from the evidence of all their documents, shrunk toward the global
rate; paths within a host are shrunk toward their host. How strongly is estimated
from the data: the less hosts differ beyond chance, the more they are pooled. Site
evidence is summed by one grouped aggregation; documents never meet in one task.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.quality_rules import text_statistics
from orderlake.llm.store import read_table, stored

FEATURES = {
    "length": "ln(1 + n_words)",
    "few_words": "double(n_words < 10)",
    "word_length": "ln((word_chars + 150) / (n_words + 25))",
    "symbols": "ln(1 + 100 * n_symbols / greatest(n_words, 1))",
    "repeated_lines": "ln(1 + 100 * n_dup_lines / greatest(n_words, 1))",
    "repeated_words": "ln(1 + 100 * n_repeat_words / greatest(n_words, 1))",
    "capitals": "ln(1 + 100 * n_capitals / greatest(word_chars, 1))",
}
# Weight of the global rate and of a host's rate, in documents, when sites don't differ.
MOST_PRIOR = 1000.0
LEAST = 1e-4


def logit(rate: Column) -> Column:
    inside = F.least(F.greatest(rate, F.lit(LEAST)), F.lit(1 - LEAST))
    return F.ln(inside / (1 - inside))


def document_evidence(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, host, path, chance``: the classifier's chance of good quality for each row of ``docs``."""
    capitals = docs.select("doc_id", "host", "path", "text", F.char_length(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[^\p{Lu}]+", "")).alias("n_capitals"))
    stats = stored(text_statistics(capitals, ["doc_id", "host", "path", "n_capitals"]), "site-statistics")
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        stats.select("doc_id", "host", "path", *[F.expr(e).alias(n) for n, e in FEATURES.items()]))
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    train = rows.join(known, "doc_id").select("features", "label")
    if train.select("label").distinct().count() < 2:  # nothing to tell apart
        return rows.select("doc_id", "host", "path", F.lit(0.5).alias("chance"))
    model = LogisticRegression(maxIter=50, regParam=1e-4).fit(train)
    return model.transform(rows).select("doc_id", "host", "path", vector_to_array("probability")[1].alias("chance"))


def prior_strength() -> Column:
    """How many documents a prior weighs, from groups' ``n``, ``good`` and ``prior`` by the method of moments."""
    chance = F.sum(F.col("prior") * (1 - F.col("prior")))
    between = F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("prior"), 2)) - chance
    spread = between / F.greatest(F.sum("n") - F.count("*"), F.lit(1))
    return F.coalesce(F.when(spread > 0, F.least(F.lit(MOST_PRIOR), chance / F.count("*") / spread)), F.lit(MOST_PRIOR))


def site_posteriors(evidence: DataFrame) -> tuple[DataFrame, float]:
    """Posterior rate per ``host, path`` and the global rate."""
    paths = stored(evidence.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("chance").alias("good")), "paths")
    total = paths.agg(F.sum("good") / F.sum("n")).first()[0]
    rate = 0.5 if total is None else float(total)
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).withColumn("prior", F.lit(rate))
    weight = float(hosts.agg(prior_strength()).first()[0])
    host_rates = hosts.select(F.col("host").alias("_host"), ((F.col("good") + weight * rate) / (F.col("n") + weight)).alias("prior"))
    within = stored(paths.join(host_rates, F.col("host").eqNullSafe(F.col("_host"))).drop("_host"), "host-rates")
    weight = float(within.agg(prior_strength()).first()[0])
    return within.select(F.col("host").alias("_host"), F.col("path").alias("_path"), "n", "good", "prior",
                         F.lit(weight).alias("weight")), rate


def site_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column) -> DataFrame:
    """``doc_id, text_score, site_rate, score, kept`` for each row of ``docs``.

    ``site_rate`` is the posterior of the document's path without its own
    evidence; ``score`` adds the site's log odds over the global ones to the text's.
    Null hosts and paths are sites of their own; null texts count as empty.
    """
    evidence = stored(document_evidence(docs.select("doc_id", "text", host.alias("host"), path.alias("path")), labels), "evidence")
    sites, rate = site_posteriors(evidence)
    joined = evidence.join(sites, F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path")))
    others = (F.col("good") - F.col("chance") + F.col("weight") * F.col("prior")) / (F.col("n") - 1 + F.col("weight"))
    odds = logit(F.col("chance")) + logit(others) - logit(F.lit(rate))
    score = 1 / (1 + F.exp(-odds))
    return joined.select("doc_id", F.col("chance").alias("text_score"), others.alias("site_rate"), score.alias("score"),
                         (score >= 0.5).alias("kept"))


def site_quality_table(spark: SparkSession, root: str) -> DataFrame:
    """Documents carry no address: their source stands for the host, the language section for the path."""
    return site_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"), F.col("source"), F.col("lang"))
