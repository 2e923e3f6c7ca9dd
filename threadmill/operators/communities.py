"""Communities that are related because the same people write in them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.hashing import unit_draw
from threadmill.operators.filters import BOT_AUTHORS, TOMBSTONE_AUTHOR
from threadmill.session import stored

MIN_SIMILARITY = 0.1
# Shared authors to expect in the samples of a pair at the least similarity: a standard error of 2%.
SAMPLED_SHARED = 2500
SAMPLE_SEED = 3
BLOCK = 1000  # communities of one author that one task pairs with the author's others


def related_communities(
    comments: DataFrame,
    names: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    sampled_shared: int = SAMPLED_SHARED,
) -> DataFrame:
    """Pairs of communities by the cosine of their sets of authors.

    Returns ``subreddit_a, subreddit_b`` (a < b), their exact numbers of authors,
    whether ``names`` lists them, and ``similarity`` (shared authors over the root of
    the product of both numbers). Deleted accounts and bots do not count.

    Communities of up to ``sampled_shared / min_similarity ** 2`` authors (250,000) are
    compared exactly. Larger ones keep about so many, those with the lowest hashes.
    All communities draw by the same hash, so what two samples share is a sample of
    what they share in full. Two communities can only be similar enough if the smaller has
    ``min_similarity ** 2`` of the larger one's authors, so no sample gets too thin.
    """
    members = comments.where(~F.col("author").isin(TOMBSTONE_AUTHOR, *BOT_AUTHORS))
    members = stored(members.select("subreddit", "author").distinct(), "community_authors")
    sizes = members.groupBy("subreddit").agg(F.count(F.lit(1)).alias("authors"))
    listed = names.select(F.col("name").alias("subreddit"), F.lit(True).alias("listed"))
    sizes = sizes.join(listed, "subreddit", "left").fillna(False, "listed")
    size = sampled_shared / min_similarity**2
    sample = members.join(sizes, "subreddit").where(unit_draw(SAMPLE_SEED, F.col("author")) * F.col("authors") < size)

    # An author of very many communities is split into blocks, each paired with all of them.
    blocks = sample.groupBy("author").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    sample = sample.join(blocks, "author")

    def side(suffix: str, block) -> DataFrame:
        columns = [F.col(c).alias(f"{c}_{suffix}") for c in ("subreddit", "authors", "listed")]
        return sample.select("author", block.alias("block"), *columns)

    a = side("a", F.pmod(F.xxhash64("subreddit"), F.col("blocks")).cast("int"))
    b = side("b", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    smaller, larger = F.least("authors_a", "authors_b"), F.greatest("authors_a", "authors_b")
    pairs = a.join(b, ["author", "block"]).where(
        (F.col("subreddit_a") < F.col("subreddit_b")) & (F.sqrt(smaller / larger) >= min_similarity)
    )
    columns = ["subreddit_a", "subreddit_b", "authors_a", "authors_b", "listed_a", "listed_b"]
    shared = F.col("_sampled") / F.least(F.lit(1.0), F.lit(size) / larger)
    product = F.col("authors_a").cast("double") * F.col("authors_b")
    similar = pairs.groupBy(*columns).agg(F.count(F.lit(1)).alias("_sampled"))
    return similar.select(*columns, (shared / F.sqrt(product)).alias("similarity")).where(
        F.col("similarity") >= min_similarity
    )
