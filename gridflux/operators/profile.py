"""Profiles of the consolidated contract: size, completeness, distributions, mixes.

These follow the contract's own conventions: NULL grouping keys are dropped
and sums of nothing are 0, and generation is clipped at 0 so charging does not
offset output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflux.config import DEFAULT, GridConfig
from gridflux.functions import expressions as X
from gridflux.functions.joins import bounded
from gridflux.operators.analytics import _zero_filled
from gridflux.operators.quantiles import exact_quantiles, ranked_values
from gridflux.sources.schemas import CONTRACT_COLUMNS

METRICS = ("power_mw", "emissions_tco2e")


def dataset_profile(contract: DataFrame, geocoded: DataFrame, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Rows, time range, distinct facilities, regions and fuels, and how facilities were placed."""
    # First one row per facility and attributes, so that the distinct counts run over a small table.
    per = contract.groupBy("facility_code", "network_region", "fueltech_id").agg(
        F.count("*").alias("n"), F.min("interval_ts").alias("t_min"), F.max("interval_ts").alias("t_max"))
    joined = per.join(bounded(geocoded.select("facility_code", "geocode_source"), cfg), "facility_code", "left")
    code, s = F.col("facility_code"), F.col("geocode_source")
    return joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        F.min("t_min").alias("t_min"),
        F.max("t_max").alias("t_max"),
        F.count_distinct(code).alias("n_facilities"),
        F.count_distinct("network_region").alias("n_regions"),
        F.count_distinct("fueltech_id").alias("n_fuels"),
        F.count_distinct(F.when(s == "api", code)).alias("n_api_facilities"),
        F.count_distinct(F.when(s == "region_centroid", code)).alias("n_centroid_facilities"),
    )


def missingness(contract: DataFrame) -> DataFrame:
    """Percent of NULL values per contract column, in one pass."""
    wide = contract.agg(*[
        (F.avg(F.col(c).isNull().cast("double")) * 100.0).alias(c) for c in CONTRACT_COLUMNS
    ])
    return wide.unpivot([], list(CONTRACT_COLUMNS), "column_name", "null_pct")


def _metric_values(contract: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """(keys..., metric, value) for the non-null power and emissions values."""
    long = contract.select(*keys, *METRICS).unpivot(list(keys), list(METRICS), "metric", "value")
    return long.where(F.col("value").isNotNull())


def describe_metrics(contract: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact interpolated quartiles per metric.

    Everything comes from one table of counts per value, so the contract is read once.
    """
    ranked = ranked_values(_metric_values(contract))
    v, n = F.col("value"), F.col("n")
    means = ranked.groupBy("metric").agg(F.sum(n).alias("total"), (F.sum(v * n) / F.sum(n)).alias("mean"))
    spread = ranked.join(means, "metric").groupBy("metric", "total", "mean").agg(
        F.sum(n * (v - F.col("mean")) * (v - F.col("mean"))).alias("squares"), F.min(v).alias("min"), F.max(v).alias("max"))
    quartiles = exact_quantiles(ranked, {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    deviation = F.when(F.col("total") > 1, F.sqrt(F.col("squares") / (F.col("total") - 1)))
    return spread.join(quartiles, "metric").select(
        "metric", F.col("total").alias("n"), "mean", deviation.alias("std"), "min", "p25", "p50", "p75", "max")


def approx_metric_quartiles(contract: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles per fuel and metric from a mergeable quantile sketch.

    `percentile_approx` keeps a bounded sketch per group and merges partial
    sketches across partitions, so no group's values are ever gathered; its
    rank error is at most n / accuracy.
    """
    vals = _metric_values(contract.where(F.col("fueltech_id").isNotNull()), ("fueltech_id",))
    v = F.col("value")
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return vals.groupBy("fueltech_id", "metric").agg(F.count(v).alias("n"), q.alias("q")).select(
        "fueltech_id", "metric", "n",
        F.get("q", 0).alias("p25"), F.get("q", 1).alias("p50"), F.get("q", 2).alias("p75"),
    )


def facility_counts(contract: DataFrame, top_fuels: int = 15) -> DataFrame:
    """Distinct facilities and rows per region, and for the most common fuels."""
    dims = ["network_region", "fueltech_id"]
    # Rows are counted per facility first, so that the doubled table is small.
    per = contract.groupBy("facility_code", *dims).agg(F.count(F.lit(1)).alias("n"))
    counts = per.unpivot(["facility_code", "n"], dims, "dimension", "value").where("value is not null").groupBy(
        "dimension", "value").agg(F.count_distinct("facility_code").alias("n_facilities"), F.sum("n").alias("n_rows"))
    place = F.row_number().over(Window.partitionBy("dimension").orderBy(F.col("n_facilities").desc(), "value"))
    return counts.withColumn("_place", place).where(
        (F.col("dimension") == "network_region") | (F.col("_place") <= top_fuels)).drop("_place")


def metric_histogram(contract: DataFrame, bins: int = 60) -> DataFrame:
    """Equal-width histograms of clipped power and emissions, empty bins included."""
    values = _metric_values(contract).groupBy("metric", X.clip0("value").alias("v")).agg(F.count(F.lit(1)).alias("n"))
    # The range reads the same columns as the bins do, so that Spark reuses the counted values and reads the contract once.
    ranges = values.groupBy("metric").agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.sum("n").alias("total")).where("total > 0")
    flat = F.col("lo") == F.col("hi")
    edges = ranges.select(
        "metric",
        F.when(flat, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        (F.when(flat, F.lit(1.0)).otherwise(F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("w"),
    )
    # Two rows (one per metric): broadcast to every value.
    bin_ = F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")), F.lit(bins - 1)).cast("int")
    counts = values.join(F.broadcast(edges), "metric").groupBy("metric", "lo", "w", bin_.alias("bin")).agg(F.sum("n").alias("n"))
    filled = counts.groupBy("metric", "lo", "w").agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("counts"))
    return filled.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")).select(
        "metric", "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce(F.try_element_at("counts", F.col("bin")), F.lit(0)).cast("long").alias("count"),
    )


def _clipped_energy() -> F.Column:
    return F.coalesce(F.sum(X.clip0("power_mw")), F.lit(0.0)) / F.lit(DEFAULT.intervals_per_hour)


def gross_fuel_mix(contract: DataFrame, top: int = 10) -> DataFrame:
    """Per fuel: clipped energy, emissions and percent shares; the largest `top` by energy."""
    per = contract.where(F.col("fueltech_id").isNotNull()).groupBy("fueltech_id").agg(
        _clipped_energy().alias("energy_mwh"),
        F.coalesce(F.sum("emissions_tco2e"), F.lit(0.0)).alias("emissions_tco2e"),
    )
    # One row per fuel: the totals are a window over this small table.
    every = Window.partitionBy()
    shares = per.select(
        "*",
        F.try_divide(F.col("energy_mwh") * 100.0, F.sum("energy_mwh").over(every)).alias("energy_share_pct"),
        F.try_divide(F.col("emissions_tco2e") * 100.0, F.sum("emissions_tco2e").over(every)).alias("emissions_share_pct"),
    )
    return shares.orderBy(F.col("energy_mwh").desc(), "fueltech_id").limit(top)


def _intensity0() -> F.Column:
    e = F.col("energy_mwh")
    return F.when(e == 0, F.lit(0.0)).otherwise(F.col("emissions_tco2e") / e)


def gross_region_totals(contract: DataFrame) -> DataFrame:
    """Per region: clipped energy, emissions, facilities and intensity (0 without energy)."""
    per = contract.where(F.col("network_region").isNotNull()).groupBy("network_region").agg(
        _clipped_energy().alias("energy_mwh"),
        F.coalesce(F.sum("emissions_tco2e"), F.lit(0.0)).alias("emissions_tco2e"),
        F.count_distinct("facility_code").alias("facilities"),
    )
    return per.select("network_region", "energy_mwh", "emissions_tco2e", "facilities", _intensity0().alias("intensity"))


def gross_fuel_intensity(contract: DataFrame, top: int = 12) -> DataFrame:
    """The `top` fuels by intensity on clipped energy (0 without energy)."""
    per = contract.where(F.col("fueltech_id").isNotNull()).groupBy("fueltech_id").agg(
        _clipped_energy().alias("energy_mwh"),
        F.coalesce(F.sum("emissions_tco2e"), F.lit(0.0)).alias("emissions_tco2e"),
    ).select("fueltech_id", "energy_mwh", "emissions_tco2e", _intensity0().alias("intensity"))
    return per.orderBy(F.col("intensity").desc(), "fueltech_id").limit(top)


def diurnal_mean_power(contract: DataFrame, cfg: GridConfig = DEFAULT) -> DataFrame:
    """Mean signed power per (Sydney hour, fuel), summed into profile groups."""
    hour = F.hour(X.local_time("interval_ts", cfg))
    per_fuel = contract.where(F.col("fueltech_id").isNotNull()).groupBy(hour.alias("hour"), "fueltech_id").agg(
        F.avg("power_mw").alias("mean_power_mw")
    )
    cells = per_fuel.groupBy("hour", X.profile_group("fueltech_id").alias("fuel_group")).agg(
        F.coalesce(F.sum("mean_power_mw"), F.lit(0.0)).alias("mean_power_mw")
    )
    return _zero_filled(cells, "hour", "mean_power_mw")


def thermal_correlation(contract: DataFrame) -> DataFrame:
    """Pearson r of power and emissions over coal, gas and distillate rows.

    r uses rows where both are present; NULL below two pairs or at zero variance.
    """
    f = F.col("fueltech_id")
    thermal = contract.where(f.startswith("coal") | f.startswith("gas") | f.startswith("distillate"))
    p, e = F.col("power_mw"), F.col("emissions_tco2e")
    both = p.isNotNull() & e.isNotNull()
    pp, ee = F.when(both, p), F.when(both, e)
    agg = thermal.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(pp, ee).alias("cov"), F.stddev_samp(pp).alias("sp"), F.stddev_samp(ee).alias("se"),
    )
    den = F.col("sp") * F.col("se")
    return agg.select("n", F.when(den > 0, F.col("cov") / den).alias("r"))
