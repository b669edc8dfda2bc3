"""Fuzzy matching of misspelt names to reference names by edit distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fuzzy_match_names(
    input_df: DataFrame,
    input_col: str,
    ref_df: DataFrame,
    ref_col: str,
    max_distance: int = 2,
) -> DataFrame:
    """Add ``matched_name`` and ``distance``, both null if no name is within ``max_distance``.

    Matching ignores case and leading or trailing spaces, and ties go to the name that sorts first.
    The rows of ``input_df`` must be distinct.

    If a name is split into ``max_distance + 1`` segments, at least one is unchanged after
    ``max_distance`` edits and shifts by at most that many positions (Li et al., "Pass-Join", 2011).
    An equi-join on segments therefore finds every match without a cross join.
    """
    num_segments = max_distance + 1
    segment_index = F.expr(f"explode(sequence(0, {max_distance}))")
    segment_start = f"(_piece * _size DIV {num_segments})"
    segment_length = f"((_piece + 1) * _size DIV {num_segments} - {segment_start})"

    ref_segments = (
        ref_df.selectExpr(
            f"{ref_col} AS matched_name", f"lower(trim({ref_col})) AS _name"
        )
        .withColumn("_size", F.length("_name"))
        .withColumn("_piece", segment_index)
        .withColumn(
            "_text", F.expr(f"substr(_name, {segment_start} + 1, {segment_length})")
        )
    )
    length_range = (
        f"sequence(length(_typed) - {max_distance}, length(_typed) + {max_distance})"
    )
    shifted_segments = f"""array_distinct(transform(
        sequence(-{max_distance}, {max_distance}),
        shift -> substr(_typed, greatest({segment_start} + shift, 0) + 1, {segment_length})))"""
    input_segments = (
        input_df.withColumn("_typed", F.expr(f"lower(trim({input_col}))"))
        .withColumn("_size", F.explode_outer(F.expr(length_range)))
        .withColumn("_piece", segment_index)
        .withColumn("_text", F.explode(F.expr(shifted_segments)))
    )
    best_match = F.expr(
        f"min(IF(distance <= {max_distance}, struct(distance, matched_name), NULL))"
    )
    return (
        input_segments.join(ref_segments, ["_size", "_piece", "_text"], "left")
        .withColumn("distance", F.levenshtein("_typed", "_name"))
        .groupBy(*input_df.columns)
        .agg(best_match.alias("_best"))
        .selectExpr(*input_df.columns, "_best.matched_name", "_best.distance")
    )
