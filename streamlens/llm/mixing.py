"""Mixing documents to target weights by iterative proportional fitting.

Documents fall into cells by source, language and topic. The cells' token
counts are raked: scaled in turn so that the sums by source, by language and by
topic meet their targets, again and again until all hold at once.
Each document is then drawn as often as gives its cell its weight in a sample
of a stated number of tokens: cells that need more than they hold repeat theirs.
Everything is DataFrame expressions; only the small table of cells is iterated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.operators.joins import sized_broadcast
from streamlens.session import LineageCutter

DIMENSIONS = ("source", "language", "topic")
NONE = "(none)"
# Words that tell topics; a document is in the topic with most different ones.
TOPIC_TERMS = {
    "legal": ("license", "copyright", "warranty", "permission", "liability"),
    "access": ("password", "secret", "token", "api_key", "login"),
    "web": ("cookie", "subscribe", "click", "privacy", "newsletter"),
}


def topic_of(text: Column, terms: Mapping[str, tuple[str, ...]] = TOPIC_TERMS, other: str = "general") -> Column:
    """Topic of a text by the words it holds; ties go to the first topic."""
    low = F.lower(text)
    score = {name: sum((F.contains(low, F.lit(w)).cast("int") for w in words), F.lit(0))
             for name, words in terms.items()}
    most = F.greatest(*score.values(), F.lit(0))
    found = F.when(most == 0, other)
    for name, count in score.items():
        found = found.when(count == most, name)
    return F.coalesce(found, F.lit(other))


def _cell_columns(docs: DataFrame, topic: Column | None) -> list[Column]:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return [F.coalesce(F.col("source").cast("string"), F.lit(NONE)).alias("source"),
            F.coalesce(F.col("lang").cast("string"), F.lit(NONE)).alias("language"),
            (topic_of(text) if topic is None else topic).alias("topic"),
            F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens")]


def tempered_targets(cells: DataFrame, power: float) -> dict[str, DataFrame]:
    """Target shares (value, share) by source, language and topic that lift
    small cells: the sums of the cells' tokens raised to ``power``. All come
    from one table of cells, so some weights meet them all at once."""
    held = cells.where("tokens > 0").withColumn("part", F.pow("tokens", F.lit(power)))
    total = held.agg(F.sum("part")).first()[0] or 1.0
    return {name: held.groupBy(F.col(name).alias("value")).agg((F.sum("part") / F.lit(total)).alias("share"))
            for name in DIMENSIONS}


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], tolerance: float = 1e-4) -> DataFrame:
    """The cells with a ``weight`` each, whose sums by every dimension in
    ``targets`` equal the target shares within ``tolerance``. Weights start as
    the cells' tokens. A sweep scales by each dimension once; the sweeps end
    when no factor differs from one. Raises an error if ten sweeps bring the
    factors no nearer to one: then the targets contradict each other on the
    cells that exist."""
    cut = LineageCutter(cells.sparkSession, "raking")
    now = cells.where("tokens > 0").withColumn("weight", F.col("tokens").cast("double"))
    for name, shares in targets.items():
        now = now.join(sized_broadcast(shares.select(F.col("value").alias(name),
                                                     F.col("share").alias(f"target_{name}"))), name)
    now = cut(now)
    errors: list[float] = []
    while True:
        now = now.withColumn("off", F.lit(0.0))
        for name in targets:
            factor = F.col(f"target_{name}") / F.sum("weight").over(Window.partitionBy(name))
            now = (now.withColumn("factor", factor).withColumn("weight", F.col("weight") * F.col("factor"))
                      .withColumn("off", F.greatest("off", F.abs(F.col("factor") - 1))).drop("factor"))
        now = cut(now)
        errors.append(now.agg(F.max("off")).first()[0] or 0.0)
        if errors[-1] <= tolerance:
            return now.drop("off", *(f"target_{name}" for name in targets))
        if len(errors) > 12 and errors[-1] > 0.99 * errors[-11]:
            raise ValueError("the target shares contradict each other: raking does not settle")
        cut.forget(cut.steps - 1)


def cell_rates(docs: DataFrame, targets: Mapping[str, DataFrame] | None = None, power: float = 0.9,
               topic: Column | None = None, total_tokens: int | None = None) -> DataFrame:
    """Per cell: source, language, topic and ``rate``, how often each of its
    documents is drawn on average. Rates keep the raked proportions and give
    ``total_tokens`` words in all, as many as the documents hold by default.
    A rate above one repeats documents, so a rare cell takes nothing from the
    others. ``targets`` may give shares (value, share) by dimension; the other
    dimensions then take the sums that result. Without any, all three have the
    targets of :func:`tempered_targets`. Cells whose values have no target are
    not drawn; documents without words weigh nothing and stay."""
    cut = LineageCutter(docs.sparkSession, "mixing")
    cells = cut(docs.select(*_cell_columns(docs, topic)).groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")))
    weights = rake(cells, targets or tempered_targets(cells, power))
    if total_tokens is None:
        total_tokens = cells.agg(F.sum("tokens")).first()[0] or 0
    scale = total_tokens / (weights.agg(F.sum("weight")).first()[0] or 1.0)
    weights = weights.select(*DIMENSIONS, (F.col("weight") * F.lit(scale) / F.col("tokens")).alias("rate"))
    return cut(cells.join(weights, [*DIMENSIONS], "left").select(
        *DIMENSIONS, F.when(F.col("tokens") == 0, 1.0).otherwise(F.coalesce("rate", F.lit(0.0))).alias("rate")))


def _copies(rate: Column, seed: int) -> Column:
    """How often a document is drawn: the rate, rounded up or down by a
    uniform number from 0 to 1 that depends on the doc_id alone."""
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def mix(docs: DataFrame, seed: int = 1, **how) -> DataFrame:
    """Per row: doc_id, source, language, topic, tokens (words), probability
    of being drawn at all, whether it is drawn, and how many copies. Null
    values form cells of their own; rows that repeat a doc_id are drawn
    together."""
    rates = sized_broadcast(cell_rates(docs, **how))
    return (docs.select("doc_id", *_cell_columns(docs, how.get("topic"))).join(rates, [*DIMENSIONS])
                .withColumn("copies", _copies(F.col("rate"), seed))
                .select("doc_id", *DIMENSIONS, "tokens", F.least("rate", F.lit(1.0)).alias("probability"),
                        (F.col("copies") > 0).alias("drawn"), "copies"))


def drawn_documents(docs: DataFrame, seed: int = 1, **how) -> DataFrame:
    """The documents that :func:`mix` draws, with their own columns, a row for
    each copy."""
    rates = sized_broadcast(cell_rates(docs, **how).select(
        F.struct(*DIMENSIONS).alias("cell_of_mix"), F.col("rate").alias("rate_of_mix")))
    cell = F.struct(*_cell_columns(docs, how.get("topic"))[:3])
    drawn = docs.withColumn("cell_of_mix", cell).join(rates, "cell_of_mix") \
                .withColumn("copies_of_mix", _copies(F.col("rate_of_mix"), seed)).where("copies_of_mix > 0")
    return drawn.withColumn("copy_of_mix", F.explode(F.sequence(F.lit(1).cast("long"), "copies_of_mix"))) \
                .select(*docs.columns)
