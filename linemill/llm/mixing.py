"""Mix sources, languages and topics to target weights by iterative proportional fitting.

Documents fall into cells of source, language and topic. Starting from the tokens that each
cell has, the weights are scaled to the target shares of each margin in turn until all of
them hold. The mixture is scaled to a budget of tokens, and the ratio of a cell's wanted to
its present tokens is the weight of its documents: each is drawn as many whole times, and
once more with the fraction as probability. So a scarce cell is repeated and does not
shrink the others. All of it is DataFrame operations.

Topics are clusters of documents by the words they use, hashed to a fixed number of places.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.llm.frames import checkpointed, saved
from linemill.operators.joins import sized_join
from linemill.sources.tables import read_table

MARGINS = ("source", "lang", "topic")
#: Without given targets, the cells' tokens are raised to this power, which lifts the rare
#: ones, and the targets are the margins of that table. So they never contradict each other.
TEMPER = 0.9
TOPICS = 8
WORD_PLACES = 64
#: Characters and not bytes, which would favour languages with many accents.
CHARS_PER_TOKEN = 4


def with_words(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``docs``, saved with ``_source``, ``_lang``, ``_tokens`` and
    ``_shares``, how often a document's words fall on each place. A null source or language
    is a value of its own; a null text is empty and counts one token."""
    text = F.coalesce("text", F.lit(""))
    own = {"_source": F.coalesce("source", F.lit("")), "_lang": F.coalesce("lang", F.lit("")),
           "_tokens": F.ceil((F.char_length(text) + 1) / CHARS_PER_TOKEN), "_words": F.split(F.lower(text), " ")}
    rows = docs.select(*[F.col(f"`{c}`") for c in keep if c not in (*own, "_topic")], *[value.alias(name) for name, value in own.items()])
    for step in (HashingTF(numFeatures=WORD_PLACES, inputCol="_words", outputCol="_counts"),
                 Normalizer(inputCol="_counts", outputCol="_shares")):
        rows = step.transform(rows)
    return saved(rows.drop("_words", "_counts"), "words")


def with_topic(rows: DataFrame, topics: int = TOPICS) -> DataFrame:
    """``rows`` with ``_topic``, a cluster of all documents by their words.

    Documents with the same words are one row with a weight, dealt and ordered by them, so
    the same documents give the same topics however they are stored. Fewer kinds of
    documents than topics give as many topics.
    """
    kinds = rows.groupBy(F.xxhash64(vector_to_array("_shares")).alias("_hash")).agg(
        F.first("_shares").alias("_shares"), F.count(F.lit(1)).alias("_n"))
    kinds = checkpointed(kinds.sortWithinPartitions("_hash"))
    topics = kinds.limit(topics).count()
    if topics < 2:
        return rows.withColumn("_topic", F.lit("topic-0")).drop("_shares")
    clusters = KMeans(k=topics, seed=1, maxIter=10, weightCol="_n", featuresCol="_shares", predictionCol="_cluster").fit(kinds)
    return clusters.transform(rows).withColumn("_topic", F.concat(F.lit("topic-"), "_cluster")).drop("_shares", "_cluster")


def target_shares(cells: DataFrame, margin: str, given: dict[str, float]) -> DataFrame:
    """``(margin, target)``: the wanted share of all tokens for each value that occurs."""
    if any(share <= 0 for share in given.values()):
        raise ValueError("target shares must be positive")
    table = F.broadcast(cells.sparkSession.createDataFrame(list(given.items()), f"{margin} string, raw double"))
    present = cells.select(margin).distinct()
    missing = present.join(table, margin, "left_anti").count()
    if missing:
        raise ValueError(f"{missing} values of {margin[1:]} have no target")
    found = present.join(table, margin)
    total = found.agg(F.sum("raw")).first()[0]
    return found.select(margin, (F.col("raw") / total).alias(f"target{margin}"))


def tempered_shares(cells: DataFrame, margin: str, temper: float) -> DataFrame:
    """``(margin, target)``: a margin of the cells' tempered tokens, as shares."""
    sums = cells.groupBy(margin).agg(F.sum(F.pow("have", F.lit(temper))).alias("raw"))
    return sums.select(margin, (F.col("raw") / F.sum("raw").over(Window.partitionBy())).alias(f"target{margin}"))


def cell_weights(cells: DataFrame, targets: dict[str, dict[str, float]] | None = None, temper: float = TEMPER,
                 budget: float | None = None, tolerance: float = 1e-3, max_rounds: int = 50) -> DataFrame:
    """``(_source, _lang, _topic, weight)`` from cells with their tokens ``have``. The drawn
    tokens add up to ``budget``, by default as many as there are.

    Without ``targets`` all three margins are fitted to those of the tempered cells. With
    some, only these are, starting from the tempered cells, so that the other margins
    follow. Rounds go on until every fitted margin is within ``tolerance`` of its targets;
    targets that no weights of the cells can meet raise an error.
    """
    names = [f"_{m}" for m in MARGINS]
    given = {f"_{m}": shares for m, shares in (targets or {}).items() if shares is not None}
    if not cells.take(1):
        return cells.select(*names, F.lit(1.0).alias("weight"))
    rows = cells.withColumn("want", F.pow("have", F.lit(temper)) if given else F.col("have").cast("double"))
    fitted = list(given) or names
    for name in fitted:
        rows = rows.join(target_shares(cells, name, given[name]) if given else tempered_shares(cells, name, temper), name)
    rows = checkpointed(rows)
    for _ in range(max_rounds):
        off = []
        for name in fitted:
            sums = F.sum("want").over(Window.partitionBy(name))
            rows = rows.withColumn(f"off{name}", F.col(f"target{name}") / sums).withColumn("want", F.col("want") * F.col(f"off{name}"))
            off.append(F.abs(F.col(f"off{name}") - 1))
        rows = checkpointed(rows)
        if rows.agg(F.max(F.greatest(*off, F.lit(0.0)))).first()[0] < tolerance:
            break
        rows = rows.drop(*[f"off{name}" for name in fitted])
    else:
        raise ValueError("the cells cannot meet all targets at once")
    have, want = rows.agg(F.sum("have"), F.sum("want")).first()
    scale = (have if budget is None else budget) / want
    return rows.select(*names, (F.col("want") / F.col("have") * scale).alias("weight"))


def with_weight(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, temper: float = TEMPER,
                budget: float | None = None, keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of ``docs``, by default all, with its cell, ``_weight`` and
    ``_copies``, the times it is drawn. The draw depends on doc_id alone, so it is the same
    in each run and for repeated rows."""
    placed = with_topic(with_words(docs, docs.columns if keep is None else keep))
    cells = checkpointed(placed.groupBy("_source", "_lang", "_topic").agg(F.sum("_tokens").alias("have")))
    found = cell_weights(cells, targets, temper, budget).withColumnRenamed("weight", "_weight")
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mixing")), 11) / F.lit(float(1 << 53))
    whole = F.floor("_weight")
    copies = whole + (chance < F.col("_weight") - whole).cast("int")
    return sized_join(placed, found, ["_source", "_lang", "_topic"]).withColumn("_copies", copies.cast("int"))


def mixed(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, temper: float = TEMPER,
          budget: float | None = None) -> DataFrame:
    """The drawn rows of ``docs``, each as often as it is drawn, with its own columns."""
    drawn = with_weight(docs, targets, temper, budget).where("_copies > 0")
    return drawn.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its cell, its weight and how often it is drawn."""
    rows = with_weight(read_table(spark, sf_dir, "documents"), keep=["doc_id"])
    return rows.select("doc_id", *[F.col(f"_{m}").alias(m) for m in MARGINS], F.col("_tokens").alias("tokens"),
                       F.col("_weight").alias("weight"), F.col("_copies").alias("copies"))
