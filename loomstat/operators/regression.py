"""One-variable ordinary least squares, grouped and mergeable.

A fit is a one-pass aggregate of centred moments per group:
``n, mean_x, mean_y, sxx = Σ(x - x̄)², sxy = Σ(x - x̄)(y - ȳ)``, computed by
Spark's ``regr_*`` aggregates, which update centred sums and so stay exact for
x near 1e9 (the textbook ``nΣx² - (Σx)²`` does not).  Then
``slope = sxy / sxx`` and ``intercept = ȳ - slope · x̄``.  Fewer than two pairs,
or all x equal, give NULL coefficients for that group only.  Pairs with a null
x or y are skipped.

Moments of disjoint batches merge exactly (Chan, Golub and LeVeque, 1979):
``Sxx = Σ sxxᵢ + Σ nᵢ(x̄ᵢ - x̄)²`` and likewise ``Sxy``, so fits can be updated
from stored per-batch moments without reading the points again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOMENT_COLUMNS = ["n", "mean_x", "mean_y", "sxx", "sxy"]


def _usable(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.where(F.col(x).isNotNull() & F.col(y).isNotNull())


def moments(df: DataFrame, x: str = "x", y: str = "y", by: list[str] | tuple = (), with_syy: bool = False) -> DataFrame:
    """Centred moments per ``by`` group over pairs with both values present.

    Groups whose pairs are all skipped keep a row with ``n = 0`` and null means.
    When all x of a group are equal, its mean is that x and ``sxx`` and ``sxy`` are
    exactly 0, whatever rounding the merged partial means bring.  ``with_syy`` adds the
    squared deviations of y, from which a fit's error follows without the points.
    """
    xc, yc = F.col(x), F.col(y)
    used = F.when(yc.isNotNull(), xc)
    constant = F.min(used) == F.max(used)
    return df.groupBy(*by).agg(
        F.regr_count(yc, xc).cast("bigint").alias("n"),
        F.when(constant, F.min(used)).otherwise(F.regr_avgx(yc, xc)).alias("mean_x"),
        F.regr_avgy(yc, xc).alias("mean_y"),
        F.when(constant, 0.0).otherwise(F.regr_sxx(yc, xc)).alias("sxx"),
        F.when(constant, 0.0).otherwise(F.regr_sxy(yc, xc)).alias("sxy"),
        *([F.regr_syy(yc, xc).alias("syy")] if with_syy else []),
    )


def slope_of(n: Column, sxx: Column, sxy: Column) -> Column:
    """``sxy / sxx``; null when n < 2 or sxx is 0."""
    return F.when((n >= 2) & sxx.isNotNull() & (sxx != 0), sxy / sxx)


def coefficients(m: DataFrame, by: list[str] | tuple = (), keep_means: bool = False) -> DataFrame:
    """Turn a moments table into ``by, n, intercept, slope``."""
    slope = slope_of(F.col("n"), F.col("sxx"), F.col("sxy"))
    out = m.select(
        *by,
        F.col("n"),
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        slope.alias("slope"),
        *(["mean_x", "mean_y"] if keep_means else []),
    )
    return out


def fit(df: DataFrame, x: str = "x", y: str = "y", by: list[str] | tuple = (), keep_means: bool = False) -> DataFrame:
    """Least-squares line per ``by`` group: ``by, n, intercept, slope``."""
    return coefficients(moments(df, x, y, by), by, keep_means)


def merge_moments(m: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """Merge moments of disjoint batches into one row per ``by`` group.

    Means are merged around a reference mean of the group, so large offsets in
    x do not cancel.  Rows with ``n = 0`` contribute nothing.  Batches that all
    hold the same single x merge into a group with ``sxx = 0``.
    """
    by = list(by)
    m = m.where(F.col("n") > 0)
    w = Window.partitionBy(*by)
    # offsets from a reference mean of the group are exact for nearby means,
    # so large common offsets in x or y never enter the centred terms
    shifted = m.select(
        *by, *MOMENT_COLUMNS,
        F.min("mean_x").over(w).alias("_rx"), F.min("mean_y").over(w).alias("_ry"),
        F.sum("n").over(w).alias("_n"),
    ).withColumn("_ex", F.col("mean_x") - F.col("_rx")).withColumn("_ey", F.col("mean_y") - F.col("_ry"))
    with_mean = shifted.select(
        "*",
        (F.sum(F.col("n") * F.col("_ex")).over(w) / F.col("_n")).alias("_bx"),
        (F.sum(F.col("n") * F.col("_ey")).over(w) / F.col("_n")).alias("_by"),
    )
    dx = F.col("_ex") - F.col("_bx")
    dy = F.col("_ey") - F.col("_by")
    constant = (F.max("sxx") == 0) & (F.min("mean_x") == F.max("mean_x"))
    return with_mean.groupBy(*by).agg(
        F.first("_n").cast("bigint").alias("n"),
        F.when(constant, F.min("mean_x")).otherwise(F.first("_rx") + F.first("_bx")).alias("mean_x"),
        (F.first("_ry") + F.first("_by")).alias("mean_y"),
        F.when(constant, 0.0).otherwise(F.sum("sxx") + F.sum(F.col("n") * dx * dx)).alias("sxx"),
        F.when(constant, 0.0).otherwise(F.sum("sxy") + F.sum(F.col("n") * dx * dy)).alias("sxy"),
    )


def merge_pair(a: Column, b: Column) -> Column:
    """Moments of two disjoint batches together, from structs of ``MOMENT_COLUMNS`` and ``syy``."""
    n = a["n"] + b["n"]
    dx, dy = b["mean_x"] - a["mean_x"], b["mean_y"] - a["mean_y"]
    both = a["n"] * b["n"] / n
    merged = F.struct(
        n.alias("n"), (a["mean_x"] + dx * b["n"] / n).alias("mean_x"), (a["mean_y"] + dy * b["n"] / n).alias("mean_y"),
        (a["sxx"] + b["sxx"] + dx * dx * both).alias("sxx"), (a["sxy"] + b["sxy"] + dx * dy * both).alias("sxy"),
        (a["syy"] + b["syy"] + dy * dy * both).alias("syy"))
    return F.when(a["n"] == 0, b).when(b["n"] == 0, a).otherwise(merged)


_NO_MOMENTS = "named_struct('n', 0L, 'mean_x', 0D, 'mean_y', 0D, 'sxx', 0D, 'sxy', 0D, 'syy', 0D)"


def gathered_moments(m: DataFrame, by: list[str], batch: str = "batch") -> DataFrame:
    """``by`` and ``batches``: an array with the moments of each of the group's batches, in batch order.

    A group has one element per batch, however many points the batches hold.
    """
    row = F.struct(F.col(batch).alias("batch"), F.struct(*MOMENT_COLUMNS, "syy").alias("m"))
    return m.where(F.col("n") > 0).groupBy(*by).agg(F.array_sort(F.collect_list(row)).alias("batches"))


def merged_error(m: DataFrame, by: list[str], batch: str = "batch") -> DataFrame:
    """``by, n, sse``: squared residuals of each group's merged line, from per-batch moments with ``syy`` alone.

    ``Syy - Sxy²/Sxx`` cancels where the line fits nearly exactly: its error is then up
    to about 1e-16 of ``Syy`` times the number of merges, and never below 0.
    """
    whole = F.aggregate("batches", F.expr(_NO_MOMENTS), lambda total, one: merge_pair(total, one["m"]))
    total = gathered_moments(m, by, batch).select(*by, whole.alias("m")).select(*by, "m.*")
    slope = slope_of(F.col("n"), F.col("sxx"), F.col("sxy"))
    return total.select(*by, "n", F.greatest(F.col("syy") - slope * F.col("sxy"), slope * 0).alias("sse"))


def leave_one_out(m: DataFrame, by: list[str], batch: str = "batch") -> DataFrame:
    """For every batch of a group, the line fitted to all its other batches: ``by, batch, slope, mean_x, mean_y``.

    The other batches' moments are the merge of all batches before this one with all
    after it.  Nothing is subtracted from a total, so no digits are lost.  ``slope`` is
    null where the others hold fewer than two pairs or a single x.
    """
    def running(batches: Column) -> Column:
        # merges of the first 0, 1, 2, ... batches
        return F.aggregate(batches, F.array(F.expr(_NO_MOMENTS)), lambda done, one: F.concat(
            done, F.array(merge_pair(F.element_at(done, -1), one["m"]))))

    runs = gathered_moments(m, by, batch).select(
        *by, "batches", running(F.col("batches")).alias("before"), running(F.reverse("batches")).alias("after"))
    others = F.transform("batches", lambda one, i: F.struct(one["batch"].alias(batch), merge_pair(
        F.get("before", i), F.get("after", F.size("batches") - 1 - i)).alias("m")))
    rest = runs.select(*by, F.inline(others)).select(*by, batch, "m.*")
    return rest.select(*by, batch, slope_of(F.col("n"), F.col("sxx"), F.col("sxy")).alias("slope"), "mean_x", "mean_y")


def fit_from_moments(m: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """Least-squares lines from stored per-batch moments alone."""
    return coefficients(merge_moments(m, by), by)


def predict(df: DataFrame, model: DataFrame, x: str = "x", by: list[str] | tuple = (), name: str = "prediction") -> DataFrame:
    """Add ``name = intercept + slope · x`` from the model row of each row's group.

    The model must come from ``fit(..., keep_means=True)``; the prediction is
    evaluated as ``ȳ + slope · (x - x̄)``, which avoids cancellation for large x.
    Rows of an unknown group, a null x or null coefficients predict null.  The
    model is one row per group: adaptive execution broadcasts it when its
    measured size is small and falls back to a shuffle join otherwise.
    """
    coef = model.select(*by, F.col("slope").alias("_slope"), F.col("mean_x").alias("_mx"), F.col("mean_y").alias("_my"))
    joined = df.join(coef, list(by), "left") if by else df.crossJoin(coef)
    pred = F.col("_my") + F.col("_slope") * (F.col(x) - F.col("_mx"))
    return joined.withColumn(name, F.when(F.col("_slope").isNotNull(), pred)).drop("_slope", "_mx", "_my")


def residual_sse(df: DataFrame, model: DataFrame, x: str = "x", y: str = "y", by: list[str] | tuple = ()) -> DataFrame:
    """Sum of squared residuals of each group's line over its usable pairs: ``by, n, sse``."""
    scored = predict(_usable(df, x, y), model, x, by, "_pred")
    resid = F.col(y) - F.col("_pred")
    sums = scored.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.sum(resid * resid).alias("sse"))
    if not by:
        return sums
    # groups whose pairs are all skipped still get a row
    return model.select(*by).join(sums, list(by), "left").select(
        *by, F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("n"), "sse"
    )


def batch_moments(df: DataFrame, batch: Column, x: str = "x", y: str = "y", by: list[str] | tuple = ()) -> DataFrame:
    """Moments per group and batch, centred on each batch's own means."""
    return moments(df.withColumn("_batch", batch), x, y, [*by, "_batch"]).where(F.col("n") > 0)


def exact_sums(df: DataFrame, x: str = "x", y: str = "y", by: list[str] | tuple = (), scale: int = 10) -> DataFrame:
    """Exact decimal sums ``n, sx, sy, sxx, sxy`` of x and y rounded to ``scale`` decimals.

    Decimal addition is associative, so the sums, and any fit computed from
    them, are identical whatever the partitioning or task order.
    """
    p = scale + 8
    xd = F.col(x).cast(f"decimal({p},{scale})")
    yd = F.col(y).cast(f"decimal({p},{scale})")
    usable = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return usable.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sum(xd).alias("sx"), F.sum(yd).alias("sy"),
        F.sum(xd * xd).alias("sxx"), F.sum(xd * yd).alias("sxy"),
    )


def exact_coefficients(n, sx, sy, sxx, sxy) -> tuple[float | None, float | None]:
    """Intercept and slope from exact sums, in rational arithmetic; None when undefined."""
    from fractions import Fraction

    if not n or n < 2:
        return None, None
    n_, sx_, sy_, sxx_, sxy_ = (Fraction(v) for v in (n, sx, sy, sxx, sxy))
    cxx = sxx_ - sx_ * sx_ / n_
    if cxx == 0:
        return None, None
    slope = (sxy_ - sx_ * sy_ / n_) / cxx
    intercept = sy_ / n_ - slope * sx_ / n_
    return float(intercept), float(slope)


def robust_fit(points: DataFrame, by: list[str], work_dir: str, cut: float = 3.0, tolerance: float = 1e-6) -> tuple[DataFrame, DataFrame]:
    """Lines per ``by`` group that stray pairs cannot bend, and the pairs left out: ``(fits, dropped)``.

    Every round fits a line to the kept pairs and drops those whose residual exceeds
    ``cut`` times ``sqrt(squared residuals / (pairs - 2))``.  Groups that dropped a pair go
    on to the next round; dropped pairs never return.  Residuals below ``tolerance`` of the
    range of the group's usable y count as 0.  A group with fewer than three pairs or a
    single x drops nothing.

    A round keeps no points: it stores each open group's line and limit under ``work_dir``
    and the next one tests the points against all lines so far.  ``fits`` is
    ``by, n, n_dropped, intercept, slope`` and ``dropped`` has the columns of ``points``.
    """
    spark, usable = points.sparkSession, _usable(points, "x", "y")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{work_dir.rstrip('/')}/{name}")
        return spark.read.parquet(f"{work_dir.rstrip('/')}/{name}")

    def residual(line: Column) -> Column:
        return F.abs(F.col("y") - line["mean_y"] - line["slope"] * (F.col("x") - line["mean_x"]))

    kept = F.forall("lines", lambda line: (residual(line) < F.col("least")) | (residual(line) <= line["limit"]))
    line_type = "array<struct<slope:double,mean_x:double,mean_y:double,limit:double>>"
    lines = stored(usable.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_usable"), (tolerance * (F.max("y") - F.min("y"))).alias("least")).select(
        "*", F.lit(None).cast("bigint").alias("n_before"), F.array().cast(line_type).alias("lines")), "round=0")
    finished, number = None, 0
    while number == 0 or not lines.isEmpty():
        number += 1
        left = usable.join(lines, by).where(kept).select(*by, "x", "y", "least")
        line = moments(left, by=by).withColumn("slope", slope_of(F.col("n"), F.col("sxx"), F.col("sxy")))
        line = stored(line.select(*by, "n", "slope", "mean_x", "mean_y"), f"line={number}")
        off = residual(F.struct("slope", "mean_x", "mean_y"))
        spread = left.join(line, by).groupBy(*by).agg(F.sum(F.when(off >= F.col("least"), off * off).otherwise(0.0)).alias("sse"))
        limit = F.when((F.col("n") > 2) & F.col("slope").isNotNull(), cut * F.sqrt(F.col("sse") / (F.col("n") - 2)))
        after = stored(lines.join(line, by).join(spread, by).withColumn("limit", limit), f"round={number}")
        still_open = F.col("limit").isNotNull() & (F.col("n_before").isNull() | (F.col("n") < F.col("n_before")))
        done = after.where(~still_open)
        finished = done if finished is None else finished.unionByName(done)
        lines = after.where(still_open).select(*by, "n_usable", "least", F.col("n").alias("n_before"), F.concat(
            "lines", F.array(F.struct("slope", "mean_x", "mean_y", "limit"))).alias("lines"))
    fits = finished.select(*by, "n", (F.col("n_usable") - F.col("n")).alias("n_dropped"),
                       (F.col("mean_y") - F.col("slope") * F.col("mean_x")).alias("intercept"), "slope")
    dropped = usable.join(finished.where("n < n_usable").select(*by, "least", "lines"), by).where(~kept).select(*points.columns)
    return fits, dropped
