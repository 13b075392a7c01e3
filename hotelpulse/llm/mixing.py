"""Mix sources to target weights under one token budget.

Domains, languages and sources form a tree. The budget flows down it: siblings share what their
parent gets by weight, and none gets more than it can supply in a few epochs. What a node can't
use goes to its siblings; only a parent that is short as a whole leaves a rest to its own
siblings. Each source then gives whole epochs, and of its last epoch, whose order is drawn from a
seed, the documents up to its number of tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotelpulse import workspace
from hotelpulse.llm import common

LEVELS = ("domain", "lang", "source")
#: A document is used so many times at most.
EPOCHS = 4
SEED = "mixture-1"

#: Target weights of languages; others weigh OTHER_LANGUAGE.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE = 0.05

# Documents of a source are drawn by a 64-bit number; its upper bits sort them into bins, so that
# the place where a budget ends is found from sums, and only one bin is looked at row by row.
_BIN_BITS = 48


def default_weights() -> dict[str, Column]:
    """Languages weigh as the table says. Domains and sources weigh by their tokens to the power
    0.7, which gives small ones more than their share."""
    language = F.create_map(*[F.lit(x) for pair in LANGUAGE_WEIGHTS.items() for x in pair])
    tempered = F.pow("tokens", F.lit(0.7))
    return {"domain": tempered, "lang": F.coalesce(F.try_element_at(language, F.col("lang")), F.lit(OTHER_LANGUAGE)), "source": tempered}


def with_leaf(docs: DataFrame) -> DataFrame:
    """(row, id, tokens, domain, lang, source) of documents: tokens are estimated as a quarter of
    the bytes, and the domain is the form of the text by length. Nulls are called unknown."""
    tokens = F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4).cast("long")
    name = lambda c: F.coalesce(docs[c].cast("string"), F.lit("unknown"))
    rows = common.packed(docs, id=common.known_as(), tokens=tokens, lang=name("lang"), source=name("source"))
    form = F.when(F.col("tokens") < 250, "note").when(F.col("tokens") < 2500, "article").otherwise("long text")
    return rows.withColumn("domain", form)


def _divide(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Share ``given`` among siblings by ``weight``, up to each one's ``supply``: ``budget``.

    Siblings are taken by how soon they run short. Each one's fair part of what is left tells
    whether it gets all it can supply; the first that can supply more sets the rate for the rest.
    """
    siblings = Window.partitionBy(*parents, F.lit(0)).orderBy(F.col("supply") / F.col("weight"), *LEVELS[: len(parents) + 1])
    before = F.coalesce(F.sum("supply").over(siblings.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ahead = F.sum("weight").over(siblings.rowsBetween(0, Window.unboundedFollowing))
    whole = siblings.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        nodes.withColumn("rate", (F.col("given") - before) / ahead)
        .withColumn("short", F.col("supply") <= F.col("weight") * F.col("rate"))
        .withColumn("rate", F.first(F.when(~F.col("short"), F.col("rate")), ignorenulls=True).over(whole))
        .withColumn("budget", F.when(F.col("short"), F.col("supply").cast("double")).otherwise(F.col("weight") * F.col("rate")))
        .drop("rate", "short", "given", "weight")
    )


def leaf_budgets(leaves: DataFrame, share: float, weights: dict[str, Column], epochs: int = EPOCHS) -> DataFrame:
    """(domain, lang, source, tokens, budget) from the tokens of each leaf.

    The whole budget is a share of all tokens, cut to what there is. A weight is relative to siblings and may use the node's ``tokens``; nodes without a
    positive weight or without tokens get nothing.
    """
    leaves = leaves.filter("tokens > 0")
    total = min(share, epochs) * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    above = None
    for depth in range(1, len(LEVELS) + 1):
        path = list(LEVELS[:depth])
        nodes = leaves.groupBy(*path).agg(F.sum("tokens").alias("tokens")).withColumn("weight", weights[path[-1]].cast("double")).filter("weight > 0")
        nodes = nodes.withColumn("supply", F.col("tokens") * epochs)
        nodes = nodes.withColumn("given", F.lit(float(total))) if above is None else nodes.join(above, path[:-1])
        shared = _divide(nodes, path[:-1])
        above = shared.select(*path, F.col("budget").alias("given"))
    return shared.select(*LEVELS, "tokens", "budget")


def _draw(seed: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col("epochs"), F.col("id"))


def leaf_cuts(rows: DataFrame, budgets: DataFrame, seed: str = SEED) -> DataFrame:
    """(domain, lang, source, epochs, cut): the whole epochs of each leaf, and the last draw of
    the next epoch that its budget reaches."""
    plans = budgets.withColumn("epochs", F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int"))
    plans = plans.select(*LEVELS, "epochs", (F.col("budget") - F.col("epochs") * F.col("tokens") + 0.5).alias("rest"))
    drawn = rows.select(*LEVELS, "id", "tokens").join(plans, list(LEVELS)).withColumn("draw", _draw(seed)).withColumn("bin", F.shiftright("draw", _BIN_BITS))
    bins = drawn.groupBy(*LEVELS, "rest", "bin").agg(F.sum("tokens").alias("tokens"))
    upto = F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("bin"))
    last = bins.withColumn("upto", upto).filter("upto > rest and upto - tokens <= rest").select(*LEVELS, "bin", (F.col("upto") - F.col("tokens")).alias("before"))
    within = drawn.join(last, [*LEVELS, "bin"])
    # Rows of equal draw count together.
    reached = F.col("before") + F.sum("tokens").over(Window.partitionBy(*LEVELS, "bin").orderBy("draw"))
    ends = within.withColumn("reached", reached).groupBy(*LEVELS, "bin").agg(F.max(F.when(F.col("reached") <= F.col("rest"), F.col("draw"))).alias("end"))
    ends = ends.select(*LEVELS, F.coalesce("end", F.shiftleft("bin", _BIN_BITS) - 1).alias("end"))
    everything = F.when(F.col("rest") > 1, F.lit((1 << 63) - 1)).otherwise(F.lit(-(1 << 63)))
    return plans.join(ends, list(LEVELS), "left").select(*LEVELS, "epochs", F.coalesce("end", everything).alias("cut"))


def mix(rows: DataFrame, share: float = 1.0, weights: dict[str, Column] | None = None, epochs: int = EPOCHS, seed: str = SEED) -> DataFrame:
    """Choose among rows (row, id, tokens, domain, lang, source) for a budget of ``share`` of all
    their tokens. Adds ``copies``, how often a row is used; unused rows are left out.

    Rows without tokens are never used. Repeated rows are drawn together. The same seed and rows
    give the same choice, however they are spread over tasks.
    """
    # Only sizes are needed to plan; texts are neither stored nor shuffled.
    sizes = workspace.stored(rows.select(*LEVELS, "id", "tokens"), "mixing")
    budgets = leaf_budgets(sizes.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")), share, weights or default_weights(), epochs)
    cuts = workspace.stored(leaf_cuts(sizes, workspace.stored(budgets, "mixing"), seed), "mixing")
    copies = F.col("epochs") + (_draw(seed) <= F.col("cut")).cast("int")
    return rows.filter("tokens > 0").join(cuts, list(LEVELS)).withColumn("copies", copies).drop("epochs", "cut").filter("copies > 0")


def document_mixture(docs: DataFrame) -> DataFrame:
    """(doc_id, domain, lang, source, tokens, copies) of the documents in the mixture."""
    return mix(with_leaf(docs)).select("row.doc_id", *LEVELS, "tokens", "copies")


def document_mixture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_mixture(common.documents(spark, data_dir))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixture as documents, each as many times as it is used."""
    return mix(with_leaf(docs)).select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("row.*")
