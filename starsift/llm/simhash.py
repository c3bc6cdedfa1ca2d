"""Near-duplicate detection using SimHash fingerprints and a meet-in-the-middle search in Hamming space."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starsift.llm.batches import to_bytes_list, map_column_slices, temp_column_name
from starsift.llm.components import connected_components
from starsift.operators.joins import join_lookup
from starsift.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
HASH_SEED = 42
FINGERPRINT_BITS = 64


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash fingerprint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z is lower-cased. Repeated shingles are counted each time. Text with
    fewer than ``shingle_words`` words forms a single shingle. Null text and text with no words have fingerprint zero.
    """

    def fingerprint_text(data: bytes) -> bytes:
        words = data.lower().split()
        shingles = map(
            b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        return np.packbits(bit_counts > len(hashes) / 2).tobytes()

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(fingerprint_text, to_bytes_list(texts))), np.int64
            )
        )

    return map_column_slices(text, fingerprint_batch, "bigint")


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return near-duplicate edges ``a, b`` that transitively connect all fingerprints within ``max_distance`` bits.

    Each distinct ``fingerprint`` is expanded to every variant within half that Hamming distance, rounded up, so any
    two near duplicates share the variant midway between them. Fingerprints that collide on a variant are paired
    only with the one nearest to it, which by the triangle inequality is close enough to both ends of every true
    pair in that bucket. Bucket size is bounded by the number of variants per fingerprint, so there are no hot keys.
    """
    bit_flips = (
        bits
        for count in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(FINGERPRINT_BITS), count)
    )
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    ).view(np.int64)
    variants = (
        fingerprints.select("fingerprint")
        .distinct()
        .selectExpr(
            "fingerprint",
            f"explode(array({', '.join(f'{mask}L' for mask in masks)})) AS mask",
        )
        .selectExpr("fingerprint ^ mask AS variant", "mask")
    )
    variant_window = Window.partitionBy("variant").orderBy(F.bit_count("mask"), "mask")
    nearest_mask = F.first("mask").over(
        variant_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    collisions = variants.withColumn("nearest", nearest_mask).filter("mask != nearest")
    pairs = collisions.selectExpr("variant ^ mask AS one", "variant ^ nearest AS other")
    ordered_pairs = pairs.selectExpr(
        "least(one, other) AS a", "greatest(one, other) AS b"
    )
    return ordered_pairs.distinct().filter(f"bit_count(a ^ b) <= {max_distance}")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Texts with no words share fingerprint zero and are grouped like any others. Duplicate rows are preserved. Rows
    with a null id are grouped too, but ``component_id`` is null only if every id in the group is null. Other
    columns are ignored.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    representatives = _find_group_representatives(
        fingerprints, F.col("doc_id"), max_distance
    )
    grouped = join_lookup(fingerprints, representatives, ["fingerprint"])
    return grouped.selectExpr("doc_id", "fingerprint", "leader AS component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, with its columns unchanged.

    The row with the smallest ``doc_id`` is kept. Null ids sort last, and ties are broken by a hash of the text.
    """
    key_col = temp_column_name()
    row_key = F.expr(
        "struct(doc_id IS NULL AS nameless, doc_id, xxhash64(text) AS content)"
    )
    fingerprints = materialize(
        docs.select(
            row_key.alias(key_col), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    representatives = (
        _find_group_representatives(fingerprints, F.col(key_col), max_distance)
        .filter("leader = first")
        .selectExpr(f"leader AS {key_col}")
    )
    # Identical join key types and an inner join let dropDuplicates and the join share one shuffle of the texts.
    keyed_docs = docs.withColumn(
        key_col, row_key.cast(representatives.schema[key_col].dataType)
    )
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(representatives, key_col)
        .drop(key_col)
    )


def _find_group_representatives(
    fingerprints: DataFrame, row_key: Column, max_distance: int
) -> DataFrame:
    """Return the minimum ``row_key`` for each fingerprint (``first``) and for its whole group (``leader``)."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(row_key).alias("first"))
    )
    components = connected_components(
        find_near_duplicate_pairs(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    component_members = materialize(
        distinct_fingerprints.join(components, "fingerprint")
    )
    min_keys = component_members.groupBy("root").agg(F.min("first").alias("least"))
    joined = distinct_fingerprints.join(
        join_lookup(component_members.drop("first"), min_keys, ["root"]),
        "fingerprint",
        "left",
    )
    return joined.selectExpr("fingerprint", "first", "coalesce(least, first) AS leader")
