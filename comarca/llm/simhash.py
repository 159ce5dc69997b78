"""SimHash fingerprints of word lists, split into blocks that serve as join keys for similar lists.

Each fingerprint bit is a majority vote over word hashes, so lists that share most of their words
differ in few bits (Charikar, 2002). Unless the differing bits touch every block, at least one block
matches exactly, so each block can be used as a join key (Manku, Jain and Das Sarma, 2007).

If every word voted on every bit, editing one word in twenty would flip a tenth of the bits across
the whole fingerprint and change almost every block. Voting is therefore sparse: words are placed on
a hash ring, each block has a fixed position on the ring, and the next five words vote on its 64
bits. An edit then only affects the blocks in which the edited words vote.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    bit_count,
    col,
    concat,
    get,
    lit,
    size,
    sort_array,
    when,
)


def with_fingerprints(df: DataFrame, num_blocks: int) -> DataFrame:
    """Replace the non-empty word ``hashes`` array with a ``fingerprint`` of ``num_blocks`` blocks.

    Word order and duplicate words are ignored. In a short list an edit is likely to hit one of five
    voters, so the shorter the list, the more blocks fall back to three voters.
    """
    block_positions = [
        (2 * block + 1) * 2**63 // num_blocks - 2**63 for block in range(num_blocks)
    ]
    ring_with_markers = sort_array(concat("ring", lit(block_positions)))
    # Voters can wrap past the end of the ring; a single-word ring needs three extra copies.
    wrapped_ring = concat("ring", *[F.slice("ring", 1, 5)] * 3)
    first_voter_indices = {
        f"first_{n}": array_position("marked", lit(position).cast("bigint")).cast("int")
        - n
        for n, position in enumerate(block_positions, 1)
    }
    voters = {
        f"voter_{block}_{n}": get("laps", col(index_col) + n)
        for block, index_col in enumerate(first_voter_indices)
        for n in range(5)
    }
    fingerprint_blocks = (
        _majority_vote(
            [col(f"voter_{block}_{n}") for n in range(5)], size("ring") < 6 + block
        )
        for block in range(num_blocks)
    )
    return (
        df.withColumn("ring", sort_array(array_distinct("hashes")))
        .withColumns({"marked": ring_with_markers, "laps": wrapped_ring})
        .withColumns(first_voter_indices)
        .withColumns(voters)
        .select(
            *df.drop("hashes").columns, array(*fingerprint_blocks).alias("fingerprint")
        )
    )


def summary_bits(fingerprint: Column, num_blocks: int) -> Column:
    """Return a 64-bit summary of a fingerprint, taking bits from its blocks round-robin."""
    masks = (
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    )
    masked_blocks = (
        fingerprint[n].bitwiseAND(mask - (mask >> 63 << 64))
        for n, mask in enumerate(masks)
    )
    return reduce(lambda acc, x: acc.bitwiseOR(x), masked_blocks)


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits that differ between two 64-bit values."""
    return bit_count(left.bitwiseXOR(right))


def _majority_vote(voters: list[Column], is_short: Column) -> Column:
    """Return the bitwise majority of five voters, or of the first three if ``is_short``.

    The five votes are added as two carry bits and a sum bit.
    """
    a, b, c, d, e = voters
    carry = _bitwise_majority(a, b, c)
    parity = a.bitwiseXOR(b).bitwiseXOR(c)
    majority_of_five = _bitwise_majority(
        carry, _bitwise_majority(parity, d, e), parity.bitwiseXOR(d).bitwiseXOR(e)
    )
    return when(is_short, carry).otherwise(majority_of_five)


def _bitwise_majority(a: Column, b: Column, c: Column) -> Column:
    return a.bitwiseAND(b).bitwiseOR(c.bitwiseAND(a.bitwiseOR(b)))
