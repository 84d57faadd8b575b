"""A Bloom filter stored as a DataFrame, so that it can scale beyond a single machine.

It is a split-block filter (Putze, Sanders and Singler, 2007): a key hashes to one block of eight
64-bit words and sets one bit in each. It is built by aggregating per block and probed with a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, array, expr, lit

WORDS_PER_BLOCK = 8

# Gives a false positive rate of about 0.5%.
BITS_PER_KEY = 12


def _with_probe_columns(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    return df.selectExpr(
        "*",
        f"pmod(xxhash64({key}), {num_blocks}) AS block",
        f"xxhash64({key}, 1) AS _bits",
    )


def _bit_mask_sql(word_index: int) -> str:
    """Return SQL for the key's bit mask in one word, derived from six bits of its hash."""
    return f"shiftleft(1L, int((_bits >> {6 * word_index}) & 63))"


def build_bloom_filter(
    df: DataFrame, key: str, bits_per_key: int = BITS_PER_KEY
) -> DataFrame:
    """Build a filter from a column's non-null values, sized by their approximate distinct count."""
    keys = df.select(key).dropna()
    distinct_count = keys.agg(approx_count_distinct(key)).first()[0]
    num_blocks = distinct_count * bits_per_key // (64 * WORDS_PER_BLOCK) + 1
    words = (expr(f"bit_or({_bit_mask_sql(i)})") for i in range(WORDS_PER_BLOCK))
    return (
        _with_probe_columns(keys, key, num_blocks)
        .groupBy("block")
        .agg(array(*words).alias("words"), lit(num_blocks).cast("long").alias("blocks"))
    )


def with_membership(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean column that is false only if the key is definitely not in the filter."""
    first_row = bloom_filter.select("blocks").first()
    all_bits_set = " AND ".join(
        f"(words[{i}] & {_bit_mask_sql(i)}) != 0" for i in range(WORDS_PER_BLOCK)
    )
    return (
        _with_probe_columns(df, key, first_row.blocks if first_row else 1)
        .join(bloom_filter, "block", "left")
        .selectExpr(*df.columns, f"coalesce({all_bits_set}, false) AS {output_col}")
    )
