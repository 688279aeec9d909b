"""Test statistics and tail probabilities as column expressions.

Spark SQL has no error function or incomplete beta, so the tails call the
Apache Commons Math special functions bundled with Spark through ``reflect``.
They run once per test result row, never once per unit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.columns import col


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast(
        "double"
    )


def student_t_two_sided(t: str | Column, df: str | Column) -> Column:
    """Two-sided tail P(|T| >= |t|) of Student's t with ``df`` degrees of freedom:
    the regularized incomplete beta I_{df/(df+t^2)}(df/2, 1/2)."""
    t, df = col(t), col(df)
    x = df / (df + t * t)
    ok = t.isNotNull() & df.isNotNull() & (df > 0) & ~F.isnan(t) & ~F.isnan(df)
    return F.when(
        ok,
        _reflect(
            "org.apache.commons.math3.special.Beta",
            "regularizedBeta",
            x,
            df / F.lit(2.0),
            F.lit(0.5),
        ),
    )


def chi_squared_upper(chi2: str | Column, df: str | Column) -> Column:
    """P(X >= chi2) for a chi-squared X with ``df`` degrees of freedom; NULL for none."""
    chi2, df = col(chi2), col(df)
    tail = _reflect("org.apache.commons.math3.special.Gamma", "regularizedGammaQ", df / F.lit(2.0), chi2 / F.lit(2.0))
    return F.when(chi2.isNotNull() & (df > 0), tail)


def normal_two_sided(z: str | Column) -> Column:
    """Two-sided standard normal tail of |z|, capped at 1: erfc(|z| / sqrt(2))."""
    z = col(z)
    p = _reflect(
        "org.apache.commons.math3.special.Erf", "erfc", F.abs(z) / F.lit(math.sqrt(2.0))
    )
    return F.when(z.isNotNull() & ~F.isnan(z), F.least(F.lit(1.0), p))


def welch_columns(
    n_c: Column, mean_c: Column, var_c: Column, n_t: Column, mean_t: Column, var_t: Column
) -> dict[str, Column]:
    """Welch's t, degrees of freedom and two-sided p, control as sample 1.

    NULL when an arm has under two values or both variances are zero."""
    a = var_c / n_c
    b = var_t / n_t
    valid = (n_c >= 2) & (n_t >= 2) & ((a + b) > 0)
    t = F.when(valid, (mean_c - mean_t) / F.sqrt(a + b))
    dof = F.when(valid, (a + b) * (a + b) / (a * a / (n_c - 1) + b * b / (n_t - 1)))
    return {"t": t, "df": dof}


def mann_whitney_columns(
    n_c: Column, n_t: Column, rank_sum_c: Column, tie_term: Column
) -> dict[str, Column]:
    """U of the control, the continuity-corrected z, from rank sums and the
    tie term sum(c^3 - c) over tie groups.  NULL when an arm is empty or the
    variance is zero."""
    n_c, n_t = n_c.cast("double"), n_t.cast("double")
    big_n = n_c + n_t
    u = rank_sum_c - n_c * (n_c + 1) / 2
    var = n_c * n_t / 12 * (big_n + 1 - tie_term / (big_n * (big_n - 1)))
    valid = (n_c > 0) & (n_t > 0) & (big_n > 1) & (var > 0)
    z = F.when(valid, (F.abs(u - n_c * n_t / 2) - 0.5) / F.sqrt(var))
    return {"u": F.when(valid, u), "z": z}
