"""Entity resolution for food codes, based only on their names and sales periods.

Names are *normalised*: NFD-decomposed, stripped of combining marks, lowercased and trimmed.
Codes are linked if their normalised names are equal, or if the names are one edit apart and one
code's sales start on or after the other's last day. An edit is an insertion, deletion, substitution
or adjacent transposition (Damerau-Levenshtein). Each connected component is one food. See
``name_matching`` for a stricter rule that also requires a similar price.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    max_by,
    min_by,
    struct,
)

from wagebasket.operators.chains import find_component_roots
from wagebasket.operators.joins import join_lookup
from wagebasket.sources import materialize

# Sentinel values for unknown dates.
PLACEHOLDER_DATES = ("1970-01-01", "2099-12-31")


def link_foods(categories: DataFrame, prices: DataFrame) -> DataFrame:
    """Map each ``code`` and ``name`` to its group's lowest code ``food_code`` and size ``n_codes``.

    A code's sales period runs from its first to its last positive price with a known date. Codes
    with a null or empty normalised name are never linked.
    """
    valid_prices = prices.filter("value > 0").filter(
        ~col("date_from").isin(*PLACEHOLDER_DATES)
    )
    sales_periods = valid_prices.groupBy(col("category_code").alias("code")).agg(
        expr("min(date_from) AS first_day"), expr("max(date_from) AS last_day")
    )
    normalised_categories = categories.select(
        "code", "name", _normalise_name("name").alias("folded")
    )
    codes = materialize(normalised_categories.join(sales_periods, "code", "left"))
    # Two names have successive codes if one's latest start is on or after the other's earliest end.
    names = materialize(
        codes.filter("folded != ''")
        .groupBy("folded")
        .agg(
            expr("min(code) AS node"),
            expr("count(*) AS n_codes"),
            expr("max(first_day) AS latest_start"),
            expr("min(last_day) AS earliest_end"),
        )
    )
    component_roots = find_component_roots(
        _find_typo_links(names.filter("latest_start IS NOT NULL"))
    )
    resolved_names = names.join(component_roots, "node", "left").selectExpr(
        "*", "nvl(root, node) AS food_code"
    )
    component_sizes = resolved_names.groupBy("food_code").agg(
        expr("sum(n_codes) AS n_codes")
    )
    food_lookup = materialize(
        join_lookup(
            resolved_names.select("folded", "food_code"), component_sizes, "food_code"
        )
    )
    return join_lookup(codes, food_lookup, "folded", "left").selectExpr(
        "code",
        "name",
        "nvl(food_code, code) AS food_code",
        "nvl(n_codes, 1) AS n_codes",
    )


def _normalise_name(column: str) -> Column:
    """Normalise names in a UDF, as Spark lacks NFD. It runs only on categories, never on prices."""

    def normalise(name: str | None) -> str:
        decomposed = unicodedata.normalize("NFD", name or "")
        return (
            "".join(c for c in decomposed if unicodedata.category(c)[0] != "M")
            .lower()
            .strip(" ")
        )

    @arrow_udf("string")
    def normalise_udf(names: pa.Array) -> pa.Array:
        return pa.array(map(normalise, names.to_pylist()), pa.string())

    return normalise_udf(column)


def _find_typo_links(names: DataFrame) -> DataFrame:
    """Return enough edges between names one edit apart to preserve the connected components.

    Candidates are matched by hash. Every single deletion or transposition of a name is joined to
    the full names in ``name_hashes``. Names that differ by a substitution share a blocking key: the
    position and the hash of the remaining characters. Within a block, each name is compared only
    with the earliest-ending and latest-starting names. This is sufficient because a name that
    starts after any other ends also starts after the earliest end, and likewise in reverse.
    """
    # UTF-32 is fixed-width, so substrings can be sliced by offset without scanning from the start.
    encoded_names = names.selectExpr(
        "node", "latest_start", "earliest_end", "encode(folded, 'UTF-32') AS text"
    )
    name_hashes = encoded_names.selectExpr(
        "md5(text) AS digest", "struct(* EXCEPT (text)) AS other"
    )
    prefix = "substr(text, 1, at)"
    suffix = "substr(text, at + 5)"
    transposed_pair = "substr(text, at + 5, 4) || substr(text, at + 1, 4)"
    transposed_name = f"{prefix} || {transposed_pair} || substr(text, at + 9)"
    positions = encoded_names.selectExpr(
        "*", "explode(sequence(0, length(text) - 1, 4)) AS at"
    )
    variant_hashes = positions.withColumn(
        "digest", expr(f"stack(2, md5({prefix} || {suffix}), md5({transposed_name}))")
    )

    node_struct = struct("node", "latest_start", "earliest_end")
    block_window = Window.partitionBy("at", "digest")
    representatives = array(
        min_by(node_struct, "earliest_end").over(block_window),
        max_by(node_struct, "latest_start").over(block_window),
    )
    deletion_hashes = positions.withColumn(
        "digest", expr(f"md5({prefix} || {suffix})")
    ).drop("text")
    substitution_pairs = (
        deletion_hashes.withColumn("hubs", representatives)
        .withColumn("other", explode("hubs"))
        .drop("hubs")
    )
    return (
        substitution_pairs.unionByName(
            variant_hashes.drop("text").join(name_hashes, "digest")
        )
        .filter(
            "latest_start >= other.earliest_end OR other.latest_start >= earliest_end"
        )
        .selectExpr("node", "other.node AS other")
    )
