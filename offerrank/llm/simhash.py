"""SimHash fingerprints and multi-index Hamming search, as Spark expressions.

Each fingerprint bit is the majority vote of that bit over a window of shingle hashes (Charikar, 2002). The
search follows Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing"
(2012): if two fingerprints are within Hamming distance r, at least one of their four blocks is within r // 4.
"""

from itertools import batched, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, shiftleft, shiftright

# The vote count fits exactly in five bits, so its most significant bit gives the majority.
MAX_VOTES = 31
_BLOCKS = 4
_BLOCK_BITS = 16
# Number of index rows per fingerprint in `join_within_hamming_radius`.
KEYS_PER_FINGERPRINT = _BLOCKS


def with_fingerprint(df: DataFrame, hashes: Column) -> DataFrame:
    """Add a SimHash `fingerprint` column from `hashes`, an array of odd length at most `MAX_VOTES`.

    Full adders count all 64 bit positions in parallel, using about five bitwise operations per hash.
    Shorter arrays are padded with alternating all-zero and all-one values, whose votes cancel out.
    """
    input_cols = df.columns
    df = df.withColumn("_votes", hashes)
    # Each term pairs a SQL expression with the bit of the vote count that it contributes to.
    terms = [(f"coalesce(get(_votes, {i}), {-(i % 2)}L)", 0) for i in range(MAX_VOTES)]
    count_bits = range(MAX_VOTES.bit_length())
    while len(terms) > len(count_bits):
        df = df.selectExpr(
            *input_cols, *(f"{expr} AS _term{i}" for i, (expr, _) in enumerate(terms))
        )
        aliased_terms, terms = [
            (f"_term{i}", bit) for i, (_, bit) in enumerate(terms)
        ], []
        for bit in count_bits:
            for group in batched(
                (name for name, term_bit in aliased_terms if term_bit == bit), 3
            ):
                terms += (
                    _full_adder(*group, bit)
                    if len(group) == 3
                    else [(name, bit) for name in group]
                )
    return df.selectExpr(*input_cols, f"{terms[-1][0]} AS fingerprint")


def _full_adder(a: str, b: str, c: str, bit: int) -> list[tuple[str, int]]:
    return [(f"{a} ^ {b} ^ {c}", bit), (f"({a} & {b}) | ({c} & ({a} | {b}))", bit + 1)]


def block_keys(fingerprint_col: str, family_col: str) -> Column:
    """Return an array with one index key per block. Keys never collide across integer `family_col` values."""

    def build_key(block: int) -> Column:
        bits = shiftright(fingerprint_col, block * _BLOCK_BITS).bitwiseAND(
            (1 << _BLOCK_BITS) - 1
        )
        return (
            shiftleft(col(family_col) * _BLOCKS + block, _BLOCK_BITS)
            .cast("bigint")
            .bitwiseOR(bits)
        )

    return array(*map(build_key, range(_BLOCKS)))


def _bit_flip_masks(radius: int) -> list[int]:
    bits = [1 << i for i in range(_BLOCK_BITS)]
    return [
        sum(flipped)
        for n_flips in range(radius // _BLOCKS + 1)
        for flipped in combinations(bits, n_flips)
    ]


def join_within_hamming_radius(
    query_df: DataFrame, reference_df: DataFrame, radius: int
) -> DataFrame:
    """Join each row to every reference fingerprint in its `family` within Hamming distance `radius`, as `neighbour`.

    A pair appears once per matching block. The index is broadcast, so the caller must bound the size of
    `reference_df`. Probe keys are expanded on the streamed side, so the index does not grow with the radius.
    """
    index_df = (
        reference_df.select("family", "fingerprint")
        .distinct()
        .select(
            col("fingerprint").alias("neighbour"),
            explode(block_keys("fingerprint", "family")).alias("_key"),
        )
    )
    return (
        query_df.withColumn("_block", explode(block_keys("fingerprint", "family")))
        .withColumn(
            "_flip",
            explode(F.expr(f"array({', '.join(map(str, _bit_flip_masks(radius)))})")),
        )
        .withColumn("_key", F.expr("_block ^ _flip"))
        .join(broadcast(index_df), "_key")
        .where(F.expr("bit_count(fingerprint ^ neighbour)") <= radius)
        .drop("_key", "_block", "_flip")
    )
