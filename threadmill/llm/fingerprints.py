"""Document fingerprints by winnowing, built from DataFrame functions only.

Every run of ``GRAM_WORDS`` words is hashed, and each window of ``WINDOW``
consecutive hashes contributes its minimum, the rightmost one on ties, with its
position. Two texts that share ``WINDOW + GRAM_WORDS - 1`` words in a row
therefore share a fingerprint entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.operators.ranking import with_position

GRAM_WORDS = 5
WINDOW = 8  # a power of two; half of a text of 30 words still shares an entry with the whole
POSITION_BITS = 27
LAST_POSITION = (1 << POSITION_BITS) - 1


def with_winnowed(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` plus ``name``: the selected hashes of column ``text`` in text order.

    An entry holds the hash in its upper bits and, counted down so that the
    rightmost of equal hashes is the smallest, the position in its lower bits.
    A text shorter than a gram is hashed whole; a null or blank one has no
    entries. Each step is a column of its own, so that it is computed once.
    """
    step = f"_{name}"
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")
    rows = rows.withColumn(step, F.transform(words, lambda w: F.xxhash64(w)))
    count = F.greatest(F.size(step) - (GRAM_WORDS - 1), F.least(F.size(step), F.lit(1)))

    def gram(_: Column, i: Column) -> Column:
        run = F.xxhash64(*[F.get(F.col(step), i + k) for k in range(GRAM_WORDS)])
        return F.shiftleft(run, POSITION_BITS).bitwiseOR(F.lit(LAST_POSITION) - i.cast("bigint"))

    grams = f"{step}_0"
    rows = rows.withColumn(grams, F.slice(F.transform(step, gram), F.lit(1), count))
    spans = [1 << k for k in range(WINDOW.bit_length() - 1)]
    current = grams
    for span in spans:  # minima over 2, 4, 8, ... neighbours; least() skips what lies past the end
        following = f"{step}_{span}"
        rows = rows.withColumn(following, _minima(current, span)).drop(*([current] if current != grams else []))
        current = following
    windows = F.greatest(F.size(grams) - (WINDOW - 1), F.lit(1))
    chosen = F.array_distinct(F.slice(current, F.lit(1), windows))
    return rows.withColumn(name, chosen).drop(step, grams, current)


def _minima(column: str, span: int) -> Column:
    return F.transform(column, lambda x, i: F.least(x, F.get(F.col(column), i + span)))


def fingerprint(entries: str) -> Column:
    """Entries as text: ``hash:position`` in hexadecimal, separated by spaces."""
    shown = F.transform(
        entries,
        lambda x: F.concat(
            F.lower(F.hex(F.shiftrightunsigned(x, POSITION_BITS))),
            F.lit(":"),
            F.lower(F.hex(F.lit(LAST_POSITION) - x.bitwiseAND(F.lit(LAST_POSITION)))),
        ),
    )
    return F.array_join(shown, " ")


def hashes(entries: str) -> Column:
    """The distinct hashes of the entries, without positions."""
    return F.array_distinct(F.transform(entries, lambda x: F.shiftright(x, POSITION_BITS)))


def likeness(left: str, right: str) -> Column:
    """Shared hashes over all hashes of two columns of distinct hashes; two empty sets are alike."""
    shared = F.size(F.array_intersect(left, right))
    total = F.size(left) + F.size(right) - shared
    return F.when(total == 0, F.lit(1.0)).otherwise(shared / total)


def next_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, next_id, half)``: the next smaller id, or the largest after the last.

    ``half`` is half the document's length in characters, rounded down. Only
    ids and lengths are sorted, not texts.
    """
    sizes = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("size"))
    placed = with_position(sizes, [F.col("doc_id").desc(), F.col("size")], "place")
    total = placed.agg(F.max("place").alias("n")).first()["n"] or 1
    after = placed.select(F.col("doc_id").alias("next_id"), F.col("place").alias("wanted"))
    wanted = (F.col("place") % total + 1).alias("wanted")
    return placed.select("doc_id", F.floor(F.col("size") / 2).cast("int").alias("half"), wanted).join(
        after, "wanted"
    ).select("doc_id", "next_id", "half")


def compare_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every whole text and of an edited copy, with their likeness.

    The edited copy has its second half replaced by as much of the start of the
    next document (by descending id). Null texts count as empty. Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``; other columns are ignored. Ids must be unique:
    rows that share one are joined with each other's neighbours.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    following = next_documents(texts).withColumnRenamed("doc_id", "before_id").withColumnRenamed("next_id", "doc_id")
    heads = with_winnowed(texts.join(following, "doc_id"), "text", "entries").select(
        F.col("before_id").alias("doc_id"),
        F.substr("text", F.lit(1), F.col("half")).alias("head"),
        hashes("entries").alias("next_hashes"),
    )
    rows = texts.join(heads, "doc_id").withColumn("n_chars", F.length("text"))
    kept = (F.col("n_chars") - F.floor(F.col("n_chars") / 2)).cast("int")
    rows = rows.withColumn("edited", F.concat(F.substr("text", F.lit(1), kept), "head"))
    rows = with_winnowed(with_winnowed(rows, "text", "own"), "edited", "changed")
    rows = rows.withColumn("own_hashes", hashes("own")).withColumn("edited_hashes", hashes("changed"))
    return rows.select(
        "doc_id",
        F.col("n_chars").cast("bigint").alias("n_chars"),
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        fingerprint("own").alias("fingerprint"),
        fingerprint("changed").alias("edited_fingerprint"),
        likeness("own_hashes", "edited_hashes").alias("near_edited"),
        likeness("own_hashes", "next_hashes").alias("near_next"),
    )
