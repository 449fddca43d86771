"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words. A target of, say, 1.4 times the
source's size means one certain copy of each of its documents and a sample
worth 0.4 of its words. For the sample each document draws a random number u
from its key and gets the rank

    (u / (1 - u)) / (p / (1 - p))

with p its inclusion probability, which grows with how much the document is
preferred; documents are taken in rank order until the words are used up;
around that point a few documents are swapped so that the sizes add up. Ranks
depend on the key, the chances and the seed only, so reruns agree.

The rank at which a source is cut is found from word counts per range of
ranks, narrowed twice, so no source is ever sorted or held in one task. What is known of each
source stays in a table, so there may be any number of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.texts import WORD, cut, stored, uniform
from ledgerline.operators.dense_keys import dense_number

#: Ranges of ranks counted at a time; a power of two keeps their bounds exact.
RANGES = 4096
#: Documents offered for a swap, per size class and side of the cut.
SLOTS = 16


def text_size(text: Column) -> Column:
    """Number of words of a text (0 for null)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose(text: Column) -> Column:
    """How much of a text is letters and white space, from 0.05 to 1: a preference for prose over symbols."""
    kept = F.length(F.regexp_replace(text, r"[^\p{L}\s]+", ""))
    return F.greatest(F.lit(0.05), F.try_divide(kept, F.length(text)))


def share_out(parts: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: ``share`` x all of ``total``, split by ``weight``, no part above ``most`` x its total.

    What a part cannot take is shared again among the others by weight. Only
    sums over all parts reach the driver.
    """
    limit = F.col("total") * F.lit(float(most))
    everything = parts.agg(F.sum("total")).first()[0] or 0
    unit, known = 0.0, None
    while True:
        full = F.col("weight") * unit > limit
        found = parts.agg(
            F.count_if(full), F.coalesce(F.sum(F.when(full, F.col("total"))), F.lit(0)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        n_full, taken, weights = found
        if n_full == known or not weights:
            return parts.withColumn("target", F.least(F.col("weight") * unit, limit))
        unit, known = (share * everything - most * taken) / weights, n_full


def _of_source(rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
    """Add a table's columns per source to rows; null is a source like any other."""
    return rows.join(table, F.col("source").eqNullSafe(F.col("mix_source")), how)


@dataclass(frozen=True)
class Mix:
    """How to mix sources: their weights, the size of the mix, and the seed of the draws.

    ``weights`` maps sources to weights (those left out get none), or lists
    weights given in turn to the sources in code point order, null last. All
    targets together are ``share`` times all words; none is above ``most``
    times its source. ``preference`` is an optional positive column of the
    documents: within a source, chances to be drawn are in proportion to it.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    most: float = 2.0
    seed: int = 0
    preference: Column | str | None = None
    key: str = "doc_id"
    text: str = "text"
    source: str = "source"

    def _liked(self) -> Column:
        given = self.preference
        given = F.col(given) if isinstance(given, str) else F.lit(1.0) if given is None else given
        # Kept apart from 0, so that every document has a rank; null counts as 1.
        return F.greatest(F.lit(1e-6), F.coalesce(given.cast("double"), F.lit(1.0)))

    def sizes(self, docs: DataFrame) -> DataFrame:
        """``doc_id, source, size, liked`` of each document, checkpointed so that texts are read once."""
        return cut(
            docs.select(
                F.col(self.key).alias("doc_id"),
                F.col(self.source).alias("source"),
                text_size(F.col(self.text)).alias("size"),
                self._liked().alias("liked"),
            )
        )

    def _weigh(self, totals: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            rows = [(source, float(weight)) for source, weight in self.weights.items()]
            given = totals.sparkSession.createDataFrame(rows, "mix_source string, weight double")
            return _of_source(totals, given, "left").drop("mix_source").fillna(0.0, "weight")
        ordered = totals.withColumn("place", F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")))
        turn = (F.col("number") - 1) % len(self.weights)
        weights = F.array(*[F.lit(float(w)) for w in self.weights])
        return dense_number(ordered, "place", "number").withColumn("weight", F.get(weights, turn)).drop("place", "number")

    def plan(self, sizes: DataFrame) -> DataFrame:
        """One row per source: its size, target, certain copies, chance of one more, and where draws end."""
        # Summed as decimals, so that chances do not depend on the order of rows.
        liked = F.sum((F.col("size") * F.col("liked")).cast("decimal(38,9)")).cast("double")
        totals = sizes.groupBy("source").agg(F.sum("size").alias("total"), liked.alias("liked"))
        copies = F.coalesce(F.try_divide("target", "total"), F.lit(0.0))
        sources = share_out(stored(self._weigh(totals)), self.share, self.most).select(
            F.col("source").alias("mix_source"),
            F.col("total").alias("mix_source_size"),
            F.col("target").alias("mix_target"),
            F.floor(copies).cast("int").alias("mix_whole"),
            # Of a document liked 1; the mean over the source's words is what the source lacks.
            F.coalesce((copies - F.floor(copies)) * F.try_divide("total", "liked"), F.lit(0.0)).alias("mix_chance"),
            (F.col("target") - F.floor(copies) * F.col("total")).alias("wanted"),
        )
        return self._even_out(sizes, self._cut_ranks(sizes, sources)).drop("wanted", "left", "open")

    def _ranked(self, rows: DataFrame, plan: DataFrame) -> DataFrame:
        """Add the plan of its source and ``mix_rank``, from 0 to 1, to each row; null without a chance."""
        chance = F.least(F.lit(0.999), F.col("mix_chance") * F.col("liked"))
        u = uniform(F.xxhash64("doc_id", F.lit(self.seed)))
        odds = (u / (1 - u)) / (chance / (1 - chance))
        return _of_source(rows, plan).withColumn("mix_rank", F.when(chance > 0, odds / (1 + odds)))

    def _cut_ranks(self, sizes: DataFrame, sources: DataFrame) -> DataFrame:
        """Add the first rank whose document no longer fits (``mix_cut``) and the words ``left`` before it.

        Word counts per range of ranks find the range where the wanted words
        run out; that range is split again, and then its single ranks are counted.
        """
        state = sources.withColumns({"mix_cut": F.lit(0.0), "left": F.col("wanted"), "open": F.col("wanted") > 0})
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("at"))
        span = 1.0
        for width in (1 / RANGES, 1 / RANGES**2, None):
            offset = F.col("mix_rank") - F.col("mix_cut")
            at = F.floor(offset / width) * width + F.col("mix_cut") if width else F.col("mix_rank")
            ends = (
                self._ranked(sizes, state.filter("open"))
                .filter((offset >= 0) & (offset < span))
                .groupBy("source", "left", at.alias("at"))
                .agg(F.sum("size").alias("size"))
                .withColumn("before", upto - F.col("size"))
                .filter(F.col("before") + F.col("size") > F.col("left"))
                .groupBy("source")
                .agg(F.min(F.struct("at", (F.col("left") - F.col("before")).alias("left"))).alias("end"))
            )
            ended = F.col("end").isNotNull()
            state = stored(
                _of_source(ends, state, "right").select(
                    *sources.columns,
                    # A source whose words never run out is taken whole.
                    F.when(ended, F.col("end.at")).when(F.col("open"), 1.0).otherwise(F.col("mix_cut")).alias("mix_cut"),
                    F.when(ended, F.col("end.left")).otherwise(0.0).alias("left"),
                    ended.alias("open"),
                )
            )
            span = width
        return state

    def _even_out(self, sizes: DataFrame, state: DataFrame) -> DataFrame:
        """Add ``mix_flipped``, ranks near the cut that are decided the other way so that words add up.

        Each turn is offered the documents nearest the cut of every size class,
        on either side, and tries them with the document at the cut and without
        it. A source is done when it is within a thousandth of the words wanted
        or when no offer brings it closer.
        """
        missing = F.abs("left") > F.col("wanted") / 1000
        state = state.withColumns({"mix_flipped": F.array().cast("array<double>"), "open": missing})
        kept = state.columns
        gain = F.when(F.col("taken"), -F.col("doc.size")).otherwise(F.col("doc.size"))
        nearest = F.min(F.struct(F.abs(F.col("mix_rank") - F.col("mix_cut")), F.col("mix_rank").alias("rank"), "size"))
        while not state.filter("open").isEmpty():
            offers = (
                self._ranked(sizes.filter("size > 0"), state.filter("open"))
                .filter("mix_rank is not null")
                .groupBy("source", _drawn().alias("taken"), F.floor(4 * F.log2("size")), F.pmod(F.hash("mix_rank"), F.lit(SLOTS)))
                .agg(nearest.alias("doc"))
                .groupBy("source")
                .agg(F.sort_array(F.collect_list(F.struct("doc.size", gain.alias("gain"), "doc.rank")), asc=False).alias("offers"))
            )
            at_cut = F.filter("offers", lambda o: o["rank"] == F.col("mix_cut"))
            others = F.filter("offers", lambda o: o["rank"] != F.col("mix_cut"))
            without = _swap(others, F.col("left"), F.array().cast("array<double>"))
            with_it = _swap(others, F.col("left") - F.get(at_cut, F.lit(0))["gain"], F.array("mix_cut"))
            # A null or equal second way leaves the first.
            found = (
                _of_source(offers, state, "right")
                .withColumns({"without": without, "with_it": with_it})
                .withColumn("end", F.when(F.abs("with_it.left") < F.abs("without.left"), F.col("with_it")).otherwise(F.col("without")))
            )
            closer = F.coalesce(F.abs("end.left") < F.abs("left"), F.lit(False))
            old, new = F.col("mix_flipped"), F.col("end.ranks")
            changed = {
                "left": F.when(closer, F.col("end.left")).otherwise(F.col("left")),
                "mix_flipped": F.when(closer, F.array_union(F.array_except(old, new), F.array_except(new, old))).otherwise(old),
                "open": closer & (F.abs("end.left") > F.col("wanted") / 1000),
            }
            state = stored(found.select(*[changed.get(c, F.col(c)).alias(c) for c in kept]))
        return state

    def copies(self, rows: DataFrame, plan: DataFrame) -> DataFrame:
        """Add the plan and ``mix_copies``, how often the mix takes each row, to rows with ``doc_id, source, liked``."""
        drawn = F.coalesce(_drawn(), F.lit(False)).cast("int")
        return self._ranked(rows, plan).withColumn("mix_copies", F.col("mix_whole") + drawn)

    def apply(self, docs: DataFrame) -> DataFrame:
        """``docs`` with each row repeated as often as the mix takes it.

        Null texts have size 0; null is a source of its own; rows with equal or
        null keys are drawn together. All columns pass through, whatever their
        names. Texts are shuffled only if the table of sources is too large to broadcast.
        """
        plan = self.plan(self.sizes(docs))
        rows = docs.select(
            F.col(self.key).alias("doc_id"),
            F.col(self.source).alias("source"),
            self._liked().alias("liked"),
            F.struct("*").alias("document"),
        )
        taken = self.copies(rows, plan).filter("mix_copies > 0")
        return taken.select("document", F.explode(F.sequence(F.lit(1), "mix_copies"))).select("document.*")


def _drawn() -> Column:
    """Whether a ranked row is in the sample of its source."""
    return (F.col("mix_rank") < F.col("mix_cut")) != F.array_contains("mix_flipped", F.col("mix_rank"))


def _swap(offers: Column, left: Column, ranks: Column) -> Column:
    """Words left and ranks swapped after taking, largest first, each offer that brings the words closer."""

    def step(so_far: Column, offer: Column) -> Column:
        rest = so_far["left"] - offer["gain"]
        # Going too far is worth it only if clearly less is missing then.
        better = F.try_divide(rest, so_far["left"]).between(-0.75, 1)
        swapped = F.struct(rest.alias("left"), F.array_append(so_far["ranks"], offer["rank"]).alias("ranks"))
        return F.when(better, swapped).otherwise(so_far)

    return F.aggregate(offers, F.struct(left.alias("left"), ranks.alias("ranks")), step)
