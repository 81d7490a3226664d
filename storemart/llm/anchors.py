"""Hamming-distance self-join of 64-bit fingerprints, using the anchor points of a covering code.

The method is from Afrati et al., "Fuzzy Joins Using MapReduce" (2012). The anchors are the Hamming
codewords on the low 63 bits. That code is perfect: every fingerprint has exactly one anchor within
the covering radius of 1, its home anchor. If two fingerprints are within a threshold of each other,
each is within radius plus threshold of the other's home anchor. Fingerprints are therefore
replicated to all anchors within that distance and compared with each anchor's own fingerprints.

The 2**57 anchors are computed from syndromes and never enumerated. No input can create a hot key:
an anchor has at most 128 distinct fingerprints of its own, and 83,456 replicas at a threshold of 2.
"""

from functools import cache, reduce
from itertools import combinations
from math import ceil
from operator import xor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storemart.session import create_small_df

CODE_BITS = 63
COVERING_RADIUS = 1
MAX_THRESHOLD = 3

_VISITS_PER_TASK = 4_000_000


def find_pairs_within_distance(fingerprints: DataFrame, threshold: int) -> DataFrame:
    """Return each pair (`one`, `other`) of distinct `fingerprint`s within `threshold` bits once.

    A pair would match at both home anchors. Comparing it only at the larger one halves the
    replication: at a threshold of 2, about 326 of a fingerprint's 652 replicas are shuffled.
    """
    if not 0 <= threshold <= MAX_THRESHOLD:
        raise ValueError(f"threshold must be from 0 to {MAX_THRESHOLD}")
    spark = fingerprints.sparkSession
    fingerprint = F.col("fingerprint")
    anchor = F.col("anchor")
    corrections = corrections_by_syndrome(COVERING_RADIUS + threshold)
    schema = StructType.fromDDL("syndrome int, corrections array<long>")
    syndrome_table = create_small_df(spark, list(enumerate(corrections)), schema)

    low_bits = fingerprint.bitwiseAND(2**CODE_BITS - 1)
    decoded = fingerprints.select(fingerprint, _syndrome(fingerprint).alias("syndrome"))
    home_mask = F.lit([masks[0] for masks in corrections])[F.col("syndrome")]
    decoded = decoded.withColumn("home", low_bits.bitwiseXOR(home_mask))
    home_assignments = decoded.select(
        F.col("home").alias("anchor"), fingerprint.alias("one")
    )

    # Repartition explicitly: Spark would size tasks by the input rows, not the exploded replicas.
    max_replicas = fingerprints.count() * max(map(len, corrections))
    num_partitions = max(ceil(max_replicas / _VISITS_PER_TASK), 1)
    replicas = (
        decoded.repartition(num_partitions, fingerprint)
        .join(
            F.broadcast(syndrome_table), "syndrome"
        )  # Always 64 rows, one per syndrome.
        .select(fingerprint, "home", F.explode("corrections").alias("correction"))
        .withColumn("anchor", low_bits.bitwiseXOR(F.col("correction")))
        .filter(anchor >= F.col("home"))
        # The XOR with the anchor is sparse, so it compresses far better than the fingerprint.
        .select(anchor, fingerprint.bitwiseXOR(anchor).alias("difference"))
    )
    left = F.col("one")
    right = anchor.bitwiseXOR(F.col("difference"))
    is_cross_anchor = (
        F.bit_count(F.col("difference").bitwiseAND(2**CODE_BITS - 1)) > COVERING_RADIUS
    )
    candidates = replicas.join(home_assignments.hint("shuffle_hash"), "anchor")
    is_within_threshold = F.bit_count(left.bitwiseXOR(right)) <= threshold
    matches = candidates.filter(
        is_within_threshold & (is_cross_anchor | (right < left))
    )
    return matches.select(left, right.alias("other"))


@cache
def corrections_by_syndrome(reach: int) -> list[list[int]]:
    """Return, per syndrome, the XOR masks of up to `reach` bits that map a word to an anchor.

    A word's syndrome is the XOR of the 1-based positions of its set bits; anchors have syndrome 0.
    The first mask in each list gives the home anchor.
    """
    masks: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for weight in range(reach + 1):
        for positions in combinations(range(1, CODE_BITS + 1), weight):
            masks[reduce(xor, positions, 0)].append(
                sum(1 << (pos - 1) for pos in positions)
            )
    return masks


def _syndrome(fingerprint: Column) -> Column:
    def compute_parity(check_bit: int) -> Column:
        mask = sum(1 << (pos - 1) for pos in range(1, CODE_BITS + 1) if pos & check_bit)
        return F.bit_count(fingerprint.bitwiseAND(mask)) % 2 * check_bit

    return sum(compute_parity(1 << bit) for bit in range(CODE_BITS.bit_length()))
