"""Checks for item data issues that silently affect the plan: suspect pack sizes and mistyped item codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossdock.operators.joins import lookup_join
from crossdock.operators.packs import (
    fill_default_pack_sizes,
    inner_pack_size,
    join_conversions,
    outer_pack_size,
)
from crossdock.plans.items import get_pack_units
from crossdock.sources.scratch import materialize
from crossdock.sources.sizes import broadcast_if_small
from crossdock.sources.tables import Tables

# Edit types between an entered code and the intended one. A positive value is a substitution at that position.
_SAME, _EXTRA, _MISSING = 0, -1, -2


def find_pack_size_issues(tables: Tables) -> DataFrame:
    """Return one row per item and pack size issue, with the pack sizes used by the plan."""
    size_range = F.min("base_qty").alias("smallest"), F.max("base_qty").alias(
        "base_qty"
    )
    units = join_conversions(
        get_pack_units(tables),
        tables.unit_conversions.groupBy("unit_id").agg(*size_range),
        "left",
    )
    per_item = units.groupBy("item_code").agg(
        inner_pack_size(),
        outer_pack_size(),
        F.min(F.when(F.col("is_inner"), F.col("smallest"))).alias("smallest_inner"),
        F.min(F.when(F.col("is_outer"), F.col("smallest"))).alias("smallest_outer"),
        F.max(F.col("is_inner") & F.col("is_outer")).alias("in_both_classes"),
        F.max(F.zeroifnull("base_qty") < 1).alias("lacks_size"),
    )
    items = fill_default_pack_sizes(
        per_item.join(tables.item_master, "item_code", "left_semi")
    )

    inner_size, outer_size, inner_pack, outer_pack = map(
        F.col, ("inner_size", "outer_size", "inner_pack", "outer_pack")
    )
    checks = {
        "both_classes": F.col("in_both_classes"),
        "no_usable_size": F.col("lacks_size"),
        "conflicting_sizes": (F.col("smallest_inner") < inner_size)
        | (F.col("smallest_outer") < outer_size),
        "fractional_size": (inner_size > inner_pack) | (outer_size > outer_pack),
        "outer_not_multiple": (outer_pack > 1) & (outer_pack % inner_pack != 0),
    }
    findings = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return items.select(
        "item_code", F.explode(findings).alias("finding"), inner_pack, outer_pack
    )


def suggest_item_codes(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Suggest the closest known code within edit distance 1 for each unknown code, ignoring case and surrounding spaces.

    To avoid pairwise comparison, both sides generate join keys from their single-character deletions. Two codes
    are within one edit if and only if they share a key, so an equi-join finds all candidates.
    """
    code_counts = (
        lines.dropna(subset="item_code")
        .groupBy("item_code")
        .agg(F.count("*").alias("line_count"))
    )
    unknown_codes = materialize(
        code_counts.join(items, "item_code", "left_anti").withColumn(
            "plain", _normalize_item_code()
        )
    )

    join_keys = ["kind", "rest"]
    unknown_keys = materialize(
        _explode_edit_keys(
            unknown_codes.select("plain").distinct(), whole=_MISSING, shortened=_EXTRA
        )
    )
    known_keys = _explode_edit_keys(
        items.select("item_code", _normalize_item_code().alias("plain")),
        whole=_EXTRA,
        shortened=_MISSING,
    )
    candidates = known_keys.join(
        broadcast_if_small(unknown_keys), join_keys, "left_semi"
    ).groupBy(join_keys)
    candidates = candidates.agg(
        F.count("*").alias("candidates"), F.min("item_code").alias("suggested_code")
    )

    best_matches = (
        unknown_keys.join(candidates, join_keys)
        .groupBy("plain", (F.col("kind") != _SAME).cast("int").alias("edit_distance"))
        .agg(
            F.sum("candidates").alias("candidates"),
            F.min("suggested_code").alias("suggested_code"),
        )
        .groupBy("plain")
        .agg(
            F.min(F.struct("edit_distance", "suggested_code", "candidates")).alias(
                "best"
            )
        )
    )
    return lookup_join(
        unknown_codes, best_matches, ["plain"], "left", hot_in=unknown_codes
    ).select(
        "item_code",
        "line_count",
        "best.suggested_code",
        "best.edit_distance",
        F.zeroifnull("best.candidates").alias("candidate_count"),
    )


def _normalize_item_code() -> Column:
    return F.upper(F.trim("item_code"))


def _explode_edit_keys(codes: DataFrame, whole: int, shortened: int) -> DataFrame:
    """Explode each normalized `plain` code into the (`kind`, `rest`) join keys that match codes within one edit.

    `whole` is the edit type when this side has the shorter code, and `shortened` when it has the longer code.
    """
    code, position = F.col("plain"), F.col("place")
    variant = F.when(position == 0, code).otherwise(
        F.overlay(code, F.lit(""), position, F.lit(1))
    )
    # Deleting any character in a run of identical characters gives the same string, so count it only once.
    is_run_start = (position == 1) | (
        F.substring(code, position, 1) != F.substring(code, position - 1, 1)
    )
    length_edit_type = F.when(position == 0, whole).when(is_run_start, shortened)
    code_positions = codes.withColumn(
        "place", F.explode(F.sequence(F.lit(_SAME), F.length(code)))
    )
    edit_keys = code_positions.withColumn("rest", variant).withColumn(
        "kind", F.explode(F.array(position, length_edit_type))
    )
    return edit_keys.where(F.col("kind").isNotNull())
