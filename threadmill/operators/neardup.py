"""Near-duplicate texts: token sets, vocabulary, min-hash, similarity joins.

A text's token set is its distinct tokens (lower-cased, split on white space).
Two rows are near duplicates when the Jaccard distance of their sets,
1 - |A and B| / |A or B|, is strictly below ``max_distance``.

The joins work on distinct sets: rows with identical sets collapse into one set
(their pairs are at distance 0), so repeated short replies cost one set, not
one row each. Candidate set pairs come from one of three plans:

* **equal parts** (exact, for small distances): sets that differ in at most k
  tokens agree on one of k + 1 parts into which token hashes deal them, so only
  hashes of whole parts are joined, which few texts but near copies share;
* **prefix filtering** (exact, for larger distances): with tokens ordered rarest
  first, two sets above the threshold must share a token among the first
  ``|A| - floor(t |A|)`` of each, so only those prefix tokens are joined and a
  set's most common words stay out of the join;
* **banded min-hash** (approximate, no false pairs): 16 bands of 8 min-hashes;
  sets agreeing on a whole band are candidates.

Where distances up to more than a half count, nearly all pairs are candidates, and
:mod:`~threadmill.operators.all_pairs` compares all texts without storing pairs.

Candidates are then checked exactly in integer arithmetic, so a distance equal
to the threshold is never paired and no returned pair is false.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.text import tokens
from threadmill.operators.all_pairs import compare_all
from threadmill.operators.key_filter import one_per_key, rows_sharing_keys, rows_with_keys, rows_without_keys
from threadmill.operators.ranking import with_position
from threadmill.session import checkpointed, stored

DEFAULT_MAX_DISTANCE = 0.1
EXPORT_MAX_DISTANCE = 0.05
VOCABULARY_CAP = 262_144
SIGNATURE_HASHES = 10
SIGNATURE_SEED = 1
COMMON_TOKENS = 65_536
LSH_BANDS = 16
LSH_ROWS = 8
LSH_SEED = 7
PARTS_MAX_DISTANCE = 0.2  # up to here a part holds about five tokens or more
PREFIX_MAX_DISTANCE = 0.5  # beyond it common words are in most prefixes

_U64 = np.uint64


def comment_tokens(comments: DataFrame) -> DataFrame:
    """Tokens of each row in text order, repeats kept (possibly empty)."""
    return comments.select("dump_file", "line_no", "id", tokens(F.col("text")).alias("tokens"))


def token_vocabulary(token_rows: DataFrame, cap: int | None = VOCABULARY_CAP) -> DataFrame:
    """Per token: occurrences, rows containing it, and its rank by occurrences
    (then token by code point); tokens ranked above ``cap`` are dropped.

    Each row's tokens are sorted so that the first occurrence of a token in the
    row is the one whose predecessor differs; one aggregation then yields both
    counts. Ranks come from a distributed global order, not a single task.
    """
    sorted_rows = token_rows.select(F.array_sort(F.col("tokens")).alias("s"))
    flagged = sorted_rows.select(
        F.explode(
            F.transform(
                F.col("s"),
                lambda t, i: F.struct(
                    t.alias("token"),
                    ((i == 0) | (t != F.get(F.col("s"), i - 1))).alias("first"),
                ),
            )
        ).alias("e")
    )
    counts = flagged.groupBy(F.col("e.token").alias("token")).agg(
        F.count(F.lit(1)).alias("term_count"),
        F.count(F.when(F.col("e.first"), F.lit(1))).alias("doc_count"),
    )
    ranked = with_position(counts, [F.col("term_count").desc(), F.col("token").asc()], name="rank")
    if cap is not None:
        ranked = ranked.where(F.col("rank") <= cap)
    return ranked.select("token", "term_count", "doc_count", F.col("rank").cast("int").alias("rank"))


def _hash(seed: int, index: int, token: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(index), token)


def minhash_signatures(
    token_rows: DataFrame, num_hashes: int = SIGNATURE_HASHES, seed: int = SIGNATURE_SEED
) -> DataFrame:
    """``num_hashes`` min-hash values of each row's token set (rows with tokens).

    Hash i of a token is a 64-bit hash of (seed, i, token); the signature is
    the minimum of each over the set. Repeats do not change a minimum.
    """
    exploded = token_rows.select(
        "dump_file", "line_no", "id", F.explode(F.array_distinct(F.col("tokens"))).alias("token")
    )
    mins = exploded.groupBy("dump_file", "line_no", "id").agg(
        *[F.min(_hash(seed, i, F.col("token"))).alias(f"h{i}") for i in range(num_hashes)]
    )
    return mins.select(
        "dump_file", "line_no", "id", F.array(*[F.col(f"h{i}") for i in range(num_hashes)]).alias("signature")
    )


# ---------------------------------------------------------------------------
# Token sets


def keyed_token_sets(rows: DataFrame, *more: str) -> DataFrame:
    """``set_id, id, tokens`` and the columns ``more`` of each row with tokens.

    ``tokens`` are sorted and distinct, and ``set_id`` is the MD5 of the space-joined
    set; tokens hold no white space, so the join is unambiguous. The result is stored,
    since sets, members and every join after them read it.
    """
    keyed = rows.select("id", *more, F.array_sort(F.array_distinct(tokens(F.col("text")))).alias("tokens"))
    keyed = keyed.where(F.size("tokens") > 0)
    return stored(keyed.select(F.unhex(F.md5(F.concat_ws(" ", "tokens"))).alias("set_id"), "id", "tokens", *more), "token_sets")


def distinct_sets(keyed: DataFrame) -> DataFrame:
    """``set_id, tokens, size``, each set once."""
    return one_per_key(keyed.select("set_id", "tokens"), "set_id").withColumn("size", F.size("tokens"))


def token_sets(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct token sets and their members.

    ``rows`` has ``id`` and ``text``. Returns ``sets(set_id, tokens, size)``
    with sorted distinct tokens, and ``members(set_id, id)``, one for each row.
    Rows without tokens are left out.
    """
    keyed = keyed_token_sets(rows)
    return distinct_sets(keyed), keyed.select("set_id", "id")


def matched_members(members: DataFrame, set_pairs: DataFrame) -> DataFrame:
    """The distinct ``members`` of sets that are in a pair or that other members have too.

    Most texts resemble no other, so few members are moved and stored.
    """
    paired = checkpointed(set_pairs.select(F.explode(F.array("set_a", "set_b")).alias("set_id")).distinct())
    matched = rows_with_keys(members, "set_id", paired).unionByName(rows_sharing_keys(members, "set_id"))
    return stored(matched.distinct(), "set_members")


def _threshold(max_distance: float) -> Fraction:
    d = Fraction(str(max_distance))
    if not 0 < d <= 1:
        raise ValueError(f"max_distance must be in (0, 1], got {max_distance}")
    return d


def _below(inter: Column, union: Column, d: Fraction) -> Column:
    """1 - inter / union < d, exactly: q * (union - inter) < p * union."""
    return F.lit(d.denominator) * (union - inter) < F.lit(d.numerator) * union


def _distance(inter: Column, union: Column) -> Column:
    return F.lit(1.0) - inter.cast("double") / union.cast("double")


def _length_ok(size_a: Column, size_b: Column, d: Fraction) -> Column:
    """min / max size > similarity threshold, a necessary condition."""
    t = 1 - d
    lo, hi = F.least(size_a, size_b), F.greatest(size_a, size_b)
    return F.lit(t.denominator) * lo > F.lit(t.numerator) * hi


def verified(candidates: DataFrame, sets_a: DataFrame, sets_b: DataFrame, max_distance: float) -> DataFrame:
    """Exact distance of candidate set pairs ``(set_a, set_b)``; keeps those below ``max_distance``."""
    d = _threshold(max_distance)
    candidates = stored(candidates, "candidates")
    sets_a, sets_b = (
        rows_with_keys(sets, "set_id", candidates.select(F.col(side).alias("set_id")))
        for sets, side in ((sets_a, "set_a"), (sets_b, "set_b"))
    )
    a = sets_a.select(F.col("set_id").alias("set_a"), F.col("tokens").alias("ta"), F.col("size").alias("sa"))
    b = sets_b.select(F.col("set_id").alias("set_b"), F.col("tokens").alias("tb"), F.col("size").alias("sb"))
    joined = candidates.join(a, "set_a").join(b, "set_b")
    inter = F.size(F.array_intersect("ta", "tb"))
    scored = joined.select("set_a", "set_b", inter.alias("inter"), (F.col("sa") + F.col("sb") - inter).alias("union"))
    return scored.where(_below(F.col("inter"), F.col("union"), d)).select(
        "set_a", "set_b", _distance(F.col("inter"), F.col("union")).alias("distance")
    )


def _exploded(sets: DataFrame, d: Fraction) -> DataFrame:
    """The tokens of sets long enough to match another set.

    The nearest set to one of n tokens is that set with one more token, at
    distance 1 / (n + 1).
    """
    long_enough = sets.where((F.col("size") + 1) * d.numerator > d.denominator)
    return long_enough.select("set_id", "size", F.explode("tokens").alias("token"))


def _mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values that look random for any different ``values``."""
    values = (values ^ (values >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> _U64(27))) * _U64(0x94D049BB133111EB)
    return values ^ (values >> _U64(31))


def _map_token_hashes(
    sets: DataFrame, d: Fraction, work: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, dict]], schema: str
) -> DataFrame:
    """``set_id`` and the columns ``schema`` that ``work`` makes of the sets long enough to match another.

    ``work`` gets the token hashes of many sets, one set after the other, and the sets'
    sizes; it returns the number of the set that each new row belongs to, and the columns.
    The nearest set to one of n tokens is that set with one more token, at distance
    1 / (n + 1).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("hashes")
            sizes = hashes.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            if len(sizes):
                owner, columns = work(hashes.flatten().to_numpy().view(_U64), sizes)
                ids = batch.column("set_id").take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns.values())], ["set_id", *columns])

    long_enough = sets.where((F.col("size") + 1) * d.numerator > d.denominator)
    hashed = long_enough.select("set_id", F.transform("tokens", lambda t: F.xxhash64(t)).alias("hashes"))
    return hashed.mapInArrow(run, f"set_id binary, {schema}")


def size_classes(d: Fraction, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest size of each class up to that of ``largest`` and one more, and its number of parts.

    A set only matches sets of its own class and the classes beside it. Sets that match,
    the larger one in a class, differ in fewer tokens than the class has parts.
    """
    t = 1 - d
    starts, parts = [1], []
    while len(starts) < 3 or starts[-3] <= largest:
        end = (starts[-1] * t.denominator - 1) // t.numerator
        parts.append((2 * d.numerator * end - 1) // (2 * d.denominator - d.numerator) + 1)
        starts.append(end + 1)
    return np.array(starts[:-1]), np.array(parts)


def set_parts(sets: DataFrame, max_distance: float) -> DataFrame:
    """``set_id, size, part, parity``: hashes of the parts of each set, for its size class and the next.

    Bit i of ``parity`` tells whether an odd number of the set's tokens fall on i, so the
    parities of two sets differ in no more bits than the sets do in tokens.
    """
    d = _threshold(max_distance)

    def work(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, dict]:
        starts, parts = size_classes(d, int(sizes.max()))
        own = np.searchsorted(starts, sizes, "right") - 1
        begins = np.cumsum(sizes) - sizes
        mixed = _mixed(hashes)
        parity = np.bitwise_xor.reduceat(_U64(1) << (mixed >> _U64(58)), begins)
        rows = []
        for size_class in (own, own + 1):
            count = parts[size_class]
            first = np.cumsum(count) - count
            owner = np.repeat(np.arange(len(sizes)), count)
            number = np.arange(len(owner)) - first[owner]
            keys = _mixed((size_class[owner] << 32 | number).astype(_U64) + _U64(1))
            part = (mixed & _U64(0xFFFFFFFF)).astype(np.int64) % np.repeat(count, sizes)
            np.add.at(keys, np.repeat(first, sizes) + part, _mixed(mixed))
            rows.append((owner, keys))
        owner, keys = map(np.concatenate, zip(*rows))
        # 40 bits tell most parts apart and take less room; every candidate is checked anyway.
        keys >>= _U64(24)
        return owner, {"size": sizes[owner].astype(np.int32), "part": keys.view(np.int64), "parity": parity[owner].view(np.int64)}

    return _map_token_hashes(sets, d, work, "size int, part bigint, parity bigint")


def _part_candidates(sets: DataFrame, max_distance: float) -> DataFrame:
    d = _threshold(max_distance)
    # Few parts occur twice, and only those are worth storing and joining.
    parts = stored(rows_sharing_keys(set_parts(sets, max_distance), "part"), "set_parts")
    a, b = (parts.select("part", *[F.col(c).alias(f"{c}_{x}") for c in ("set_id", "size", "parity")]) for x in "ab")
    # The union of sets that differ in k tokens holds (|A| + |B| + k) / 2, and k is less than d of it.
    differ = F.bit_count(F.col("parity_a").bitwiseXOR(F.col("parity_b")))
    close = differ * (2 * d.denominator - d.numerator) < (F.col("size_a") + F.col("size_b")) * d.numerator
    pairs = a.join(b, "part").where((F.col("set_id_a") < F.col("set_id_b")) & _length_ok(F.col("size_a"), F.col("size_b"), d) & close)
    return pairs.select(F.col("set_id_a").alias("set_a"), F.col("set_id_b").alias("set_b")).distinct()


def exact_candidates(sets: DataFrame, max_distance: float) -> DataFrame:
    """``(set_a, set_b)``, a < b: all pairs of sets below ``max_distance``, and others."""
    return (_part_candidates if max_distance <= PARTS_MAX_DISTANCE else _prefix_candidates)(sets, max_distance)


def _prefix_candidates(sets: DataFrame, max_distance: float) -> DataFrame:
    d = _threshold(max_distance)
    t = 1 - d
    # Rare tokens first, in their own order, then the commonest by frequency. Only those
    # are counted apart, a fixed number of 16 bytes each, so common words are no hot keys.
    exploded = _exploded(sets, d).withColumn("_hash", F.xxhash64("token"))
    common = exploded.groupBy("_hash").agg(F.count(F.lit(1)).alias("df"))
    common = common.orderBy(F.desc("df"), "_hash").limit(COMMON_TOKENS)
    ordered = exploded.join(F.broadcast(common), "_hash", "left").drop("_hash")
    rank = F.row_number().over(Window.partitionBy("set_id").orderBy(F.coalesce("df", F.lit(0)), "token"))
    # |A| - floor(t |A|) in exact integer arithmetic.
    prefix_len = F.col("size") - F.expr(f"(size * {t.numerator}) div {t.denominator}")
    prefix = ordered.withColumn("_r", rank).where(F.col("_r") <= prefix_len).select("set_id", "size", "token")
    a = prefix.select(F.col("set_id").alias("set_a"), F.col("size").alias("sa"), "token")
    b = prefix.select(F.col("set_id").alias("set_b"), F.col("size").alias("sb"), "token")
    pairs = a.join(b, "token").where((F.col("set_a") < F.col("set_b")) & _length_ok(F.col("sa"), F.col("sb"), d))
    return pairs.select("set_a", "set_b").distinct()


def min_hash_bands(
    sets: DataFrame, max_distance: float, bands: int = LSH_BANDS, rows: int = LSH_ROWS, seed: int = LSH_SEED
) -> DataFrame:
    """``set_id, band, key``: one key per band of ``rows`` min-hashes, for sets long enough to match another."""
    seeds = _mixed(np.arange(1, bands * rows + 1, dtype=_U64) + (_U64(seed) << _U64(32)))

    def work(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, dict]:
        begins = np.cumsum(sizes) - sizes
        keys = np.zeros((len(sizes), bands), _U64)
        for i, salt in enumerate(seeds):
            keys[:, i // rows] = _mixed(keys[:, i // rows] + np.minimum.reduceat(_mixed(hashes ^ salt), begins))
        band = np.tile(np.arange(bands, dtype=np.int32), len(sizes))
        return np.repeat(np.arange(len(sizes)), bands), {"band": band, "key": keys.ravel().view(np.int64)}

    return _map_token_hashes(sets, _threshold(max_distance), work, "band int, key bigint")


def sharing_bands(left: DataFrame, right: DataFrame) -> DataFrame:
    """``(set_a, set_b)``: different sets of ``left`` and ``right`` that agree on a band."""
    a = left.select(F.col("set_id").alias("set_a"), "band", "key")
    b = right.select(F.col("set_id").alias("set_b"), "band", "key")
    return a.join(b, ["band", "key"]).where(F.col("set_a") != F.col("set_b")).select("set_a", "set_b").distinct()


def id_pairs(set_pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """``id_a, id_b, distance`` (a < b, the smallest distance) of the ids in ``left`` and ``right``.

    ``set_pairs`` lead from sets of ``left`` to sets of ``right``, both ``(set_id, id)``;
    ids with the same set are at distance 0.
    """
    a = left.select(F.col("set_id").alias("set_a"), F.col("id").alias("ia"))
    b = right.select(F.col("set_id").alias("set_b"), F.col("id").alias("ib"))
    across = set_pairs.select("set_a", "set_b", "distance").join(a, "set_a").join(b, "set_b").select("ia", "ib", "distance")
    inside = a.join(b, F.col("set_a") == F.col("set_b")).select("ia", "ib", F.lit(0.0).alias("distance"))
    pairs = across.unionByName(inside).where("ia != ib")
    return pairs.groupBy(F.least("ia", "ib").alias("id_a"), F.greatest("ia", "ib").alias("id_b")).agg(
        F.min("distance").alias("distance")
    )


def near_duplicate_pairs(rows: DataFrame, max_distance: float = DEFAULT_MAX_DISTANCE) -> DataFrame:
    """All id pairs (a < b) of rows whose token-set distance is below ``max_distance``.

    ``rows`` needs ``id`` and ``text``. Equal ids never pair; rows without
    tokens never pair.
    """
    if max_distance > PREFIX_MAX_DISTANCE:
        return compare_all(keyed_token_sets(rows), _threshold(max_distance))
    sets, members = token_sets(rows)
    set_pairs = stored(verified(exact_candidates(sets, max_distance), sets, sets, max_distance), "set_pairs")
    members = matched_members(members, set_pairs)
    return id_pairs(set_pairs, members, members)


def near_duplicate_links(rows: DataFrame, max_distance: float = DEFAULT_MAX_DISTANCE) -> DataFrame:
    """A few of the :func:`near_duplicate_pairs`, enough to connect all ids that they connect.

    Each set's ids are linked to its smallest id, and matching sets are linked
    through their smallest ids. A thousand copies of a text then cost a thousand
    rows, not half a million pairs.
    """
    sets, members = token_sets(rows)
    set_pairs = stored(verified(exact_candidates(sets, max_distance), sets, sets, max_distance), "set_pairs")
    members = matched_members(members, set_pairs)
    first = members.groupBy("set_id").agg(F.min("id").alias("first"))
    inside = first.join(members, "set_id").select("first", F.col("id").alias("other"))
    across = set_pairs.join(first.withColumnRenamed("set_id", "set_a"), "set_a").join(
        first.select(F.col("set_id").alias("set_b"), F.col("first").alias("other")), "set_b"
    )
    links = inside.unionByName(across.select("first", "other")).where(F.col("first") != F.col("other"))
    return links.select(F.least("first", "other").alias("id_a"), F.greatest("first", "other").alias("id_b")).distinct()


def near_duplicate_pairs_approx(
    rows: DataFrame,
    max_distance: float = DEFAULT_MAX_DISTANCE,
    bands: int = LSH_BANDS,
    rows_per_band: int = LSH_ROWS,
    seed: int = LSH_SEED,
) -> DataFrame:
    """Near-duplicate pairs from banded min-hash candidates, checked exactly.

    No returned pair is false. A pair of similarity s is missed with
    probability (1 - s**rows_per_band) ** bands: about 1e-4 at s = 0.9 with
    the defaults. Identical sets collapse into one and are never missed.
    """
    sets, members = token_sets(rows)
    keys = stored(min_hash_bands(sets, max_distance, bands, rows_per_band, seed), "set_bands")
    keys = checkpointed(rows_sharing_keys(keys, "key"))
    candidates = sharing_bands(keys, keys).where("set_a < set_b")
    set_pairs = stored(verified(candidates, sets, sets, max_distance), "set_pairs")
    members = matched_members(members, set_pairs)
    return id_pairs(set_pairs, members, members)


def near_duplicate_ids(pairs: DataFrame) -> DataFrame:
    """The ids in ``pairs``, or equally in the links that stand for them."""
    return pairs.select(F.explode(F.array("id_a", "id_b")).alias("id")).distinct()


def near_duplicate_members(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose id is in some pair: the near duplicates themselves, for review."""
    return rows_with_keys(df, "id", checkpointed(ids))


def near_dedup(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose id is in no pair; with :func:`near_duplicate_members` it partitions ``df``."""
    return rows_without_keys(df, "id", checkpointed(ids))
