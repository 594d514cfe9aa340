"""Separating two overlapping effects on a rate, such as season and weekday on daily demand."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.operators.columns import with_columns_once


def fit_two_factors(
    cells: DataFrame,
    by: Sequence[str],
    factors: tuple[str, str],
    exposure: str,
    observed: str,
    tolerance: float = 1e-13,
    max_sweeps: int = 40_000,
) -> DataFrame:
    """Add `fitted_rate`: the product of one multiplier for the level of each of the two `factors`.

    Within each group, `exposure` times `fitted_rate` adds up to the `observed` total of every level
    of either factor. This is the Poisson maximum-likelihood fit, found by iterative proportional
    fitting (Deming and Stephan, 1940). A level with nothing observed gets exactly 0.

    `cells` has one row per group and pair of non-null levels, so a group is as small as its table
    of levels whatever was counted. Each group becomes one row and iterates inside its task, until
    no multiplier moves by more than `tolerance` of itself; there is no job for each sweep. A group
    that has not settled after about `max_sweeps` fails the query. That happens where cells without
    exposure leave no product that keeps all the totals.
    """
    first, second = factors

    def cells_by(factor: str) -> str:
        levels = f"array_distinct(_cells.`{factor}`)"
        lines = f"transform({levels}, level -> filter(_cells, cell -> cell.`{factor}` = level))"
        return f"map_from_arrays({levels}, {lines})"

    def balance(lines: str, other: str, multipliers: str) -> str:
        """Multipliers that make each line's total right, given those of the other factor."""
        expected = f"cell.`{exposure}` * {multipliers}[cell.`{other}`]"
        return f"""
            transform_values({lines}, (level, line) -> coalesce(try_divide(
                aggregate(line, 0D, (total, cell) -> total + cell.`{observed}`),
                aggregate(line, 0D, (total, cell) -> total + {expected})
            ), 0D))"""

    sweep = f"""
        transform(
            array({balance("_by_first", second, "state.now")}),
            firsts -> {balance("_by_second", first, "firsts")}
        )[0]"""
    settled = f"""
        array_min(zip_with(
            map_values(state.now), map_values(state.before),
            (now, before) -> abs(now - before) <= {tolerance} * now
        ))"""
    # With two nested loops, a group that has settled skips the remaining sweeps in few steps.
    turns = f"sequence(1, {math.isqrt(max_sweeps) + 1})"
    some_sweeps = f"""
        aggregate({turns}, state, (state, number) -> if(
            {settled}, state, named_struct('now', {sweep}, 'before', state.now)
        ))"""
    second_multipliers = f"""
        aggregate(
            {turns},
            named_struct(
                'now', transform_values(_by_second, (level, line) -> 1D),
                'before', transform_values(_by_second, (level, line) -> 0D)
            ),
            (state, number) -> if({settled}, state, {some_sweeps}),
            state -> if(
                {settled}, state.now, raise_error('the fit did not settle in {max_sweeps} sweeps')
            )
        )"""

    groups = cells.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("_cells")
    )
    fitted = (
        with_columns_once(
            groups, {"_by_first": cells_by(first), "_by_second": cells_by(second)}
        )
        .transform(with_columns_once, {"_seconds": second_multipliers})
        .transform(
            with_columns_once, {"_firsts": balance("_by_first", second, "_seconds")}
        )
        .selectExpr("_firsts", "_seconds", "inline(_cells)")
    )
    rate = F.expr(f"_firsts[`{first}`] * _seconds[`{second}`]")
    return fitted.select(*cells.columns, rate.alias("fitted_rate"))
