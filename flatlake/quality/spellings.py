"""Fuzzy matching of street names, so that misspellings do not split a street in street-level views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatlake.frames import all_not_null
from flatlake.operators.components import connected_components
from flatlake.operators.skew import salted_join
from flatlake.schemas import BLOCK_KEYS, STREET_KEYS
from flatlake.storage import materialize


def group_spelling_variants(sales: DataFrame) -> DataFrame:
    """Return the sale count, spelling group size and canonical (most frequent) name for each town and street name.

    Two spellings are linked if they share a block and are within edit distance 1 after uppercasing and
    trimming. Each group is a connected component. There is no pairwise comparison: names that are one edit
    apart share a match key, and each is linked to one representative name with that key.
    """
    address_counts = materialize(
        sales.filter(all_not_null(STREET_KEYS)).groupBy(*BLOCK_KEYS).count()
    )
    # Names can be long, so the graph uses numeric IDs. Materialize them so that they stay stable across reads.
    spellings = materialize(
        address_counts.groupBy(*STREET_KEYS)
        .agg(F.sum("count").alias("n_sales"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    block_spellings = salted_join(
        address_counts.filter(F.col("block").isNotNull()),
        spellings,
        STREET_KEYS,
        spread_by="block",
    )
    normalized_names = block_spellings.select(
        "town", "block", "node", F.trim(F.upper("street_name")).alias("name")
    )
    components = connected_components(_build_edges(materialize(normalized_names)))

    grouped_spellings = materialize(
        spellings.join(components, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    canonical_name = F.min(F.struct(-F.col("n_sales"), "street_name")).street_name
    groups = grouped_spellings.groupBy("root").agg(
        F.count("*").alias("group_size"), canonical_name.alias("canonical_name")
    )
    return salted_join(grouped_spellings, groups, ["root"], spread_by="node").drop(
        "node", "root"
    )


def _build_edges(names: DataFrame) -> DataFrame:
    """Build enough edges to connect the nodes in each block whose names are within edit distance 1."""
    name_keys = ["town", "block", "name"]
    distinct_names = materialize(
        names.groupBy(*name_keys).agg(
            F.min("node").alias("least"), F.count("*").alias("n_nodes")
        )
    )
    exact_matches = salted_join(
        names, distinct_names.filter(F.col("n_nodes") > 1), name_keys, spread_by="node"
    )
    fuzzy_matches = _link_single_edit_names(
        _filter_match_candidates(
            distinct_names.select(*name_keys, F.col("least").alias("node"))
        )
    )
    return fuzzy_matches.unionByName(exact_matches.select("node", "least"))


def _filter_match_candidates(names: DataFrame) -> DataFrame:
    """Keep the names that share their first or last half with another name of similar length in the same block.

    A single edit leaves one half intact, so this loses no matches and avoids the costlier keys for most names.
    """
    length = F.length("name")
    blocking_keys = [
        F.xxhash64(
            "town",
            "block",
            shorter_length,
            F.lit(side),
            substring_fn("name", F.shiftright(shorter_length, 1)),
        )
        for shorter_length in (length, length - 1)
        for side, substring_fn in enumerate((F.left, F.right))
    ]
    keyed_names = names.withColumn("key", F.explode(F.array(*blocking_keys)))
    shared_keys = (
        keyed_names.groupBy("key").count().filter(F.col("count") > 1).select("key")
    )
    return (
        salted_join(keyed_names, shared_keys, ["key"], spread_by="node")
        .drop("key")
        .distinct()
    )


def _link_single_edit_names(names: DataFrame) -> DataFrame:
    """Link distinct names that are one edit apart.

    A match key is a name's prefix and suffix around a wildcard, which either replaces one character or is
    inserted between two. Two names share a key if and only if they are one edit apart, so the number of names
    per key is bounded by the alphabet size. Keys are 128-bit hashes, so they stay small for long names.
    """
    name, wildcard_pos = F.col("name"), F.col("hole")
    prefix = F.left(name, F.shiftright(wildcard_pos, 1))
    suffix = F.substr(name, F.shiftright(wildcard_pos + 1, 1) + 1)
    key_columns = {
        f"key_{seed}": F.xxhash64(F.lit(seed), "town", "block", prefix, suffix)
        for seed in (1, 2)
    }
    return (
        names.withColumn("hole", F.explode(F.sequence(F.lit(0), F.length(name) * 2)))
        .withColumns(key_columns)
        .select(
            "node", F.min("node").over(Window.partitionBy(*key_columns)).alias("least")
        )
    )
