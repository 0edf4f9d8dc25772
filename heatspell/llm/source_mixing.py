"""Mixing sources to target weights by iterative proportional fitting (raking).

A corpus has too much of some sources, languages and topics.  Raking scales
the tokens of every combination of these until each of them has its target
share, changing the corpus as little as possible.  Documents are then drawn
as often as the scaled weights imply: on average less than once where the
corpus has too much, several times where it has too little.

The tokens are summed to one row per combination first; the fitting works on
that small table only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatspell.llm.storage import stored
from heatspell.sources.tables import read_table


def _letter_words(text: Column) -> Column:
    """The words of a text, in lower case."""
    return F.split(F.lower(text), r"[^\p{L}]+")


def topic_words(docs: DataFrame, topics: int = 16, least: float = 0.02, most: float = 0.2) -> DataFrame:
    """The words that name the topics of a corpus, one row per language, the rarest first.

    Per language they are the ``topics`` most widespread words of four letters
    or more among those found in a share of ``least`` to ``most`` of its
    documents, which leaves out words that every text needs and those of few texts.
    """
    languages = docs.groupBy(F.coalesce("lang", F.lit("")).alias("lang")).agg(F.count("*").alias("documents"))
    spread = (
        docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.explode(F.array_distinct(_letter_words(F.col("text")))).alias("word"))
        .where(F.length("word") > 3).groupBy("lang", "word").agg(F.count("*").alias("n"))
        .join(languages, "lang").where((F.col("n") >= F.col("documents") * least) & (F.col("n") <= F.col("documents") * most))
    )
    widest = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    chosen = (
        spread.withColumn("rank", F.row_number().over(widest)).where(F.col("rank") <= topics)
        .groupBy(F.col("lang").alias("topic_lang"))
        .agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("topic_words"))
    )
    return stored(chosen, "topic-words")


def with_topics(docs: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Adds ``topic``: the rarest of its language's topic words that a document contains.

    The words are those of ``topic_words``, by default of ``docs`` itself.
    Topics start with their language; documents without any topic word share
    the topic ``other``.
    """
    chosen = topic_words(docs) if chosen is None else chosen
    found = F.array_intersect(F.col("topic_words.word"), _letter_words(F.col("text")))
    return (
        docs.join(chosen, F.coalesce("lang", F.lit("")) == F.col("topic_lang"), "left")
        .select(*docs.columns, F.concat_ws(": ", "lang", F.coalesce(F.get(found, F.lit(0)), F.lit("other"))).alias("topic"))
    )


def words(text: Column) -> Column:
    """Words separated by single spaces or line breaks: a cheap measure of a text's tokens."""
    gaps = F.length(text) - F.length(F.translate(text, " \n", ""))
    return F.when(F.length(text) > 0, gaps + 1).otherwise(0)


def tempered_shares(cells: DataFrame, column: str, power: float) -> DataFrame:
    """Target shares that even out a column: each value's share of tokens, raised to ``power`` and normalised."""
    sums = cells.groupBy(column).agg(F.pow(F.sum("tokens"), power).alias("share"))
    total = sums.agg(F.sum("share")).first()[0]
    return sums.withColumn("share", F.col("share") / (total or 1.0))


def divided_shares(cells: DataFrame, column: str, whole: str, shares: DataFrame, power: float) -> DataFrame:
    """Target shares of a column whose values divide those of ``whole``, so that they add up to its ``shares``."""
    sums = cells.groupBy(whole, column).agg(F.pow(F.sum("tokens"), power).alias("part"))
    within = F.col("part") / F.greatest(F.sum("part").over(Window.partitionBy(whole)), F.lit(1e-300))
    named = shares.select(F.col(whole).alias("_whole"), "share")
    return (
        sums.withColumn("part", within).join(named, F.col(whole).eqNullSafe(F.col("_whole")))
        .select(column, (F.col("part") * F.col("share")).alias("share"))
    )


def rake(
    cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3, most_rounds: int = 15
) -> DataFrame:
    """Adds ``weight`` to ``cells``: its tokens scaled so that each target column has its target shares.

    ``targets`` maps a column of ``cells`` to rows (value, share).  A value
    without a target gets weight 0.  Rounds go on until every share is within
    ``tolerance`` of its target, or ``most_rounds`` have run (the targets then
    contradict each other in the given cells).
    """
    names = list(targets)
    shares = cells.withColumn("weight", F.col("tokens").cast("double"))
    for i, (name, target) in enumerate(targets.items()):
        wanted = target.select(F.col(name).alias("value"), F.col("share").alias(f"target_{i}"))
        shares = shares.join(wanted, F.col(name).eqNullSafe(F.col("value")), "left").drop("value")
    shares = stored(shares.fillna(0.0, [f"target_{i}" for i in range(len(names))]), "raking-targets")
    for _ in range(most_rounds):
        errors = []
        for i, name in enumerate(names):
            sums = shares.groupBy(F.col(name).alias("value")).agg(F.sum("weight").alias("sum"))
            shares = (
                shares.join(sums, F.col(name).eqNullSafe(F.col("value")))
                .withColumn("factor", F.when(F.col("sum") > 0, F.col(f"target_{i}") / F.col("sum")).otherwise(0.0))
                .withColumn("weight", F.col("weight") * F.col("factor"))
                .withColumn(f"error_{i}", F.when(F.col("weight") > 0, F.abs(F.col("factor") - 1)).otherwise(0.0))
                .drop("value", "sum", "factor")
            )
            errors.append(f"error_{i}")
        # A short lineage, however many rounds it takes; and Spark reads so small a table in few tasks.
        shares = stored(shares, "raking-round")
        error = shares.agg(F.max(F.greatest(*errors, F.lit(0.0)))).first()[0]
        shares = shares.drop(*errors)
        if error is None or error <= tolerance:
            break
    return shares.select(*cells.columns, "weight")


def mix_sources(
    docs: DataFrame,
    columns: list[str],
    targets: dict[str, DataFrame] | None = None,
    power: float = 0.9,
    divides: dict[str, str] | None = None,
    size: float = 1.0,
    seed: int = 17,
    id_column: str = "doc_id",
    tokens_column: str = "tokens",
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Draws documents so that every one of ``columns`` has its target shares of tokens.

    Without ``targets`` the shares are those of the corpus raised to
    ``power``: large sources shrink, small ones grow.  ``divides`` names
    columns whose values each belong to one value of another column, and that
    column; their shares then add up to those of the other.  The sample has about
    ``size`` times the tokens of the corpus, however rare its rarest source.
    Returns the id column, ``columns``, the tokens column, rate (how often
    the document is drawn on average), copies (how often it was) and the
    ``carried`` columns.

    Nulls in ``columns`` form a value of their own.  Documents without tokens
    (null, zero or less) are never drawn.  A row's fate depends on its id
    alone, so repeated rows share it, as do rows with a null id within a
    combination.  Other columns are ignored; no rows give no rows.
    """
    tokens = F.greatest(F.coalesce(F.col(tokens_column), F.lit(0)), F.lit(0)).cast("bigint")
    rows = docs.select(id_column, *columns, tokens.alias("tokens"), *carried)
    cells = stored(rows.groupBy(*columns).agg(F.sum("tokens").alias("tokens")), "mixing-cells")
    if targets is None:
        targets = {c: tempered_shares(cells, c, power) for c in columns}
        for part, whole in (divides or {}).items():
            targets[part] = divided_shares(cells, part, whole, targets[whole], power)
    total = F.sum("tokens").over(Window.partitionBy())
    # One row per combination: a small table, so one task may sum it.
    rate = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens") * total * size).otherwise(0.0)
    rates = stored(rake(cells, targets).select(*columns, rate.alias("rate")), "mixing-rates")
    # The table of combinations is broadcast only if its files are small; a hot combination is split otherwise.
    rates = rates.select(*[F.col(c).alias(f"_cell_{i}") for i, c in enumerate(columns)], "rate")
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_cell_{i}")) for i, c in enumerate(columns)])
    draw = F.shiftrightunsigned(F.xxhash64(id_column, F.lit(seed)), 11) / float(1 << 53)
    return rows.join(rates, same).select(
        id_column,
        *columns,
        F.col("tokens").alias(tokens_column),
        "rate",
        F.when(F.col("tokens") > 0, F.floor(F.col("rate") + draw)).otherwise(0).cast("int").alias("copies"),
        *carried,
    )


def mix_documents(docs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Mixes documents by source, language and topic; texts are measured in words."""
    named = with_topics(docs).select(
        "doc_id", "source", "lang", "topic", words(F.coalesce("text", F.lit(""))).alias("tokens"), *carried
    )
    # Texts are looked through once for the weights and the draw.
    sized = stored(named, "sized-documents")
    return mix_sources(sized, ["source", "lang", "topic"], divides={"topic": "lang"}, carried=carried)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often every document is drawn under evened-out sources, languages and topics."""
    return mix_documents(read_table(spark, tables_dir, "documents"))
