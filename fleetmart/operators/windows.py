"""Rolling means, counts and mean shifts over calendar windows.

For a window of N days, the current window ends on the row's date and the previous window is the
N days before it. Missing days are not imputed, nulls are ignored, and there is no lookahead.

A shift is a small difference of two large means, so intermediate sums must not be rounded. Each
value is scaled to millionths and split into three 13-digit limbs, which doubles sum exactly for up
to 900 arbitrary values per window, or tens of thousands of integers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, expr, lit, pmod, when

from fleetmart.functions.sql_text import quoted
from fleetmart.schemas.telemetry import MEASURE_TYPE
from fleetmart.session import get_shuffle_partitions

# Feature kinds and their data types, in column order.
FEATURE_KINDS = {
    "mean": "double",
    "count": "bigint",
    "prev_count": "bigint",
    "mean_valid": "int",
    "mean_shift": "double",
    "mean_shift_valid": "int",
}

# One salt for each bit of a positive bigint.
_SALTS = 63
# SQL for the limbs of a decimal {x}, most significant first. Most values fit the low limb and skip decimal division.
_LIMBS = {
    "high": "if(abs(double({x})) < 1e7, 0D, double({x} div 100000000000000000000BD))",
    "middle": "if(abs(double({x})) < 1e7, 0D, double({x} % 100000000000000000000BD div 10000000BD))",
    "low": "rint(1e6 * if(abs(double({x})) < 1e7, double({x}), double({x} % 10000000BD)))",
}


def feature_name(measure: str, kind: str, days: int) -> str:
    return f"{measure}_{kind}_{days}d"


def feature_family(measure: str, windows: Sequence[int]) -> list[str]:
    """Return the names of a measure and its features, in column order."""
    return [
        measure,
        *(
            feature_name(measure, kind, days)
            for kind in FEATURE_KINDS
            for days in windows
        ),
    ]


def lookback_days(windows: Sequence[int]) -> int:
    """Return the number of preceding days needed to compute a row's features."""
    return 2 * max(windows) - 1


def rolling_features(
    daily_df: DataFrame,
    entity_keys: Sequence[str],
    date_col: str,
    measures: Sequence[str],
    windows: Sequence[int],
) -> DataFrame:
    """Add each measure's rolling features to a table with one row per entity and day.

    All measures share one shuffle, one sort and one window operator. The size of a window
    partition is bounded by the number of calendar days.
    """
    total_exprs = _window_totals(
        measures, windows, "count(_{}_low)", _window_frame(entity_keys, date_col)
    )
    input_columns = [quoted(name) for name in daily_df.columns]
    return (
        _with_limbs(daily_df, measures)
        .selectExpr(*input_columns, *total_exprs)
        .selectExpr(*input_columns, *_features(measures, windows))
    )


def rolling_features_of_readings(
    readings: DataFrame,
    entity_keys: Sequence[str],
    date_col: str,
    measures: Sequence[str],
    windows: Sequence[int],
    row_key: Sequence[str],
) -> DataFrame:
    """Add rolling features to readings with any number of rows per entity and day, without deduplicating.

    The windows run over daily subtotals, which are then joined back. The join is salted by
    ``row_key``, and a day's totals are replicated only for the salts its readings use: a
    skewed day is split across many tasks, while a typical day stays a single row.
    """
    keys = [*entity_keys, date_col]
    salted = readings.withColumn("_salt", pmod(F.hash(*row_key), lit(_SALTS)))
    subtotals = (
        _with_limbs(salted, measures)
        .groupBy(*keys)
        .agg(
            expr("bit_or(shiftleft(1L, _salt))").alias("_salts"),
            *(
                F.sum(f"_{name}_{limb}").alias(f"_{name}_{limb}")
                for name in measures
                for limb in _LIMBS
            ),
            *(F.count(name).alias(f"_{name}_count") for name in measures),
        )
    )
    partitioned = subtotals.repartition(
        get_shuffle_partitions(readings.sparkSession), *entity_keys
    )
    totals = partitioned.selectExpr(
        *keys,
        "_salts",
        *_window_totals(
            measures, windows, "sum(_{}_count)", _window_frame(entity_keys, date_col)
        ),
    )
    decode_salts_sql = (
        f"filter(sequence(0, {_SALTS - 1}), salt -> getbit(_salts, salt) = 1)"
    )
    used_salts = expr(
        f"if(bit_count(_salts) = 1, array(bit_count(_salts - 1)), {decode_salts_sql})"
    )
    joined = salted.join(
        totals.withColumn("_salt", explode_outer(used_salts)), [*keys, "_salt"]
    )
    return joined.selectExpr(
        *map(quoted, readings.columns), *_features(measures, windows)
    )


def latest_features(
    daily_df: DataFrame,
    keys: Sequence[str],
    age_col: str,
    measure: str,
    windows: Sequence[int],
    **extra_aggs: Column,
) -> DataFrame:
    """Return one row per key with the value and features as of ``age_col`` = 0, plus any extra aggregates."""

    def build_age_filter(min_age: int, max_age: int) -> str:
        return f"FILTER (WHERE {quoted(age_col)} BETWEEN {min_age} AND {max_age})"

    totals = (
        _with_limbs(daily_df, [measure])
        .groupBy(*keys)
        .agg(
            *(agg.alias(name) for name, agg in extra_aggs.items()),
            F.max(when(col(age_col) == 0, col(measure))).alias(measure),
            *map(
                expr,
                _window_totals([measure], windows, "count(_{}_low)", build_age_filter),
            ),
        )
    )
    return totals.selectExpr(
        *keys, measure, *_features([measure], windows), *extra_aggs
    )


def _with_limbs(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    decimal_casts = {name: f"CAST({name} AS {MEASURE_TYPE})" for name in measures}
    limb_exprs = (
        f"{sql.format(x=decimal_casts[name])} AS _{name}_{limb}"
        for name in measures
        for limb, sql in _LIMBS.items()
    )
    return df.selectExpr("*", *limb_exprs)


def _window_frame(
    entity_keys: Sequence[str], date_col: str
) -> Callable[[int, int], str]:
    window_spec = f"PARTITION BY {', '.join(map(quoted, entity_keys))} ORDER BY {quoted(date_col)}"
    return (
        lambda min_age, max_age: f"OVER ({window_spec} RANGE BETWEEN {max_age} PRECEDING AND {min_age} PRECEDING)"
    )


def _window_totals(
    measures: Sequence[str],
    windows: Sequence[int],
    count_template: str,
    build_range_clause: Callable[[int, int], str],
) -> list[str]:
    """Build SQL for each measure's limb sums and count in every current and previous window.

    ``build_range_clause`` returns the OVER or FILTER clause that selects a window's days.
    """
    total_exprs = []
    for days in windows:
        for period, clause in (
            ("now", build_range_clause(0, days - 1)),
            ("before", build_range_clause(days, 2 * days - 1)),
        ):
            for name in measures:
                total_exprs += [
                    f"sum(_{name}_{limb}) {clause} AS _{name}_{limb}_{period}{days}"
                    for limb in _LIMBS
                ]
                total_exprs.append(
                    f"{count_template.format(name)} {clause} AS _{name}_count_{period}{days}"
                )
    return total_exprs


def _features(measures: Sequence[str], windows: Sequence[int]) -> list[str]:
    """Build SQL for the features from the ``_window_totals`` columns. An empty window's sum is null."""

    def combine_limbs(limb_sql: str) -> str:
        high, middle, low = (limb_sql.replace("LIMB", limb) for limb in _LIMBS)
        return f"((({high}) * 1e13 + ({middle})) * 1e13 + ({low}))"

    count = "_{m}_count_now{n}"
    prev_count = "_{m}_count_before{n}"
    total = "_{m}_LIMB_now{n}"
    prev_total = "_{m}_LIMB_before{n}"
    # Center both sums on the same integer near the mean to keep their cross products small.
    center = f"rint({total} / {count})"
    shift_numerator = combine_limbs(
        f"({total} - {center} * {count}) * {prev_count} - ({prev_total} - {center} * {prev_count}) * {count}"
    )
    templates = {
        "mean": f"{combine_limbs(total)} / (1e6 * {count})",
        "count": count,
        "prev_count": f"coalesce({prev_count}, 0L)",
        "mean_valid": "int(_{m}_low_now{n} IS NOT NULL)",
        "mean_shift": f"{shift_numerator} / (1e6 * {count} * {prev_count})",
        "mean_shift_valid": "int(_{m}_low_now{n} IS NOT NULL AND _{m}_low_before{n} IS NOT NULL)",
    }
    return [
        f"{templates[kind].format(m=name, n=days)} AS {feature_name(name, kind, days)}"
        for name in measures
        for kind in FEATURE_KINDS
        for days in windows
    ]
