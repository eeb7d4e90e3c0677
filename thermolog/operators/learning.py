"""Learning on device series: profile clustering and next-hour forecasts.

Both start from small per-device tables built by grouped aggregates (24
hourly means per device; one row per device and hour), so the learning step
never sees raw readings, and both run on the executors: KMeans from MLlib,
and per-device regressions solved in closed form from grouped sums.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolog.functions.timefn import epoch_seconds, truncate_to, utc_hour_of_day

HOURS = list(range(24))


def daily_profiles(readings: DataFrame) -> DataFrame:
    """Per device: mean temperature for each UTC hour of day (h00..h23) and
    the number of readings used. Hours a device never reported take its
    overall mean, so profiles compare shapes where data is missing."""
    used = readings.where(F.col("temperature").isNotNull())
    by_hour = used.select("deviceId", utc_hour_of_day("time").alias("_hour"), "temperature")
    wide = by_hour.groupBy("deviceId").pivot("_hour", HOURS).agg(F.avg("temperature"))
    overall = used.groupBy("deviceId").agg(F.avg("temperature").alias("_mean"), F.count(F.lit(1)).alias("readings"))
    joined = wide.join(overall, "deviceId")
    return joined.select(
        "deviceId",
        "readings",
        *[F.coalesce(F.col(str(h)), F.col("_mean")).alias(f"h{h:02d}") for h in HOURS],
    )


def cluster_profiles(profiles: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """KMeans (k-means|| start, Lloyd iterations on the executors) over the
    24-hour profiles. Output: deviceId, readings, cluster, distance (Euclidean
    to the cluster center), center (the 24 center values)."""
    features = VectorAssembler(inputCols=[f"h{h:02d}" for h in HOURS], outputCol="features").transform(profiles)
    features = features.persist()
    try:
        n = features.count()
        model = KMeans(k=max(1, min(k, n)), seed=seed, maxIter=max_iter, featuresCol="features",
                       predictionCol="cluster").fit(features)
        centers = [c.tolist() for c in model.clusterCenters()]
        assigned = model.transform(features)
    finally:
        features.unpersist()
    center_table = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    center = center_table[F.col("cluster")]
    vec = vector_to_array("features")
    dist = F.sqrt(F.aggregate(
        F.zip_with(vec, center, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
    ))
    return assigned.select("deviceId", "readings", F.col("cluster").cast("int").alias("cluster"),
                           dist.alias("distance"), center.alias("center"))


def hourly_maxima(readings: DataFrame) -> DataFrame:
    """One row per device and UTC hour with readings: max, mean, min, count."""
    used = readings.where(F.col("temperature").isNotNull())
    return used.groupBy("deviceId", truncate_to("time", 3600).alias("hour")).agg(
        F.max("temperature").cast("double").alias("max_t"),
        F.avg("temperature").alias("mean_t"),
        F.min("temperature").cast("double").alias("min_t"),
        F.count(F.lit(1)).alias("n"),
    )


def training_pairs(hourly: DataFrame) -> DataFrame:
    """Pairs (hour h features, max of hour h+1) for each device.

    An equi-join of the hourly table with itself shifted by one hour."""
    nxt = hourly.select(
        F.col("deviceId").alias("_d"),
        (epoch_seconds("hour") - 3600).alias("_s"),
        F.col("max_t").alias("label"),
    )
    cur = hourly.select("*", epoch_seconds("hour").alias("_s"))
    return cur.join(nxt, (cur["deviceId"] == nxt["_d"]) & (cur["_s"] == nxt["_s"]), "inner").select(
        "deviceId", "hour", "max_t", "mean_t", "min_t", "label"
    )


def with_holdout(pairs: DataFrame, holdout: float) -> DataFrame:
    """Flag the latest ``holdout`` share of each device's pairs (at least three
    pairs needed). The window holds one device's hourly pairs."""
    from pyspark.sql import Window

    w = Window.partitionBy("deviceId")
    ranked = pairs.select(
        "*",
        F.row_number().over(w.orderBy(F.col("hour").desc())).alias("_rank_desc"),
        F.count(F.lit(1)).over(w).alias("_n"),
    )
    held = (F.col("_n") >= 3) & (F.col("_rank_desc") <= F.round(F.col("_n") * F.lit(holdout)))
    return ranked.select(*pairs.columns, held.alias("holdout"))


def seasonal_change(pairs: DataFrame) -> DataFrame:
    """Fleet-wide mean change of the hourly maximum into each UTC hour of day,
    learned from training pairs only. At most 24 rows."""
    train = pairs.where(~F.col("holdout"))
    return train.groupBy("target_hod").agg(F.avg(F.col("label") - F.col("max_t")).alias("delta"))


def _ridge_2(n, sx, sxx, sr, sxr, ridge: float):
    """Closed-form solution of the shrunk least squares ``r ~ a + b * x``.

    Normal equations with penalty ``ridge * diag(1, mean(x^2))``:
    [[n + l0, sx], [sx, sxx + l1]] @ [a, b] = [sr, sxr].
    """
    l0 = F.lit(ridge)
    scale = F.greatest(F.when(n > 0, sxx / n).otherwise(F.lit(1.0)), F.lit(1e-9))
    l1 = F.lit(ridge) * scale
    det = (n + l0) * (sxx + l1) - sx * sx
    a = (sr * (sxx + l1) - sx * sxr) / det
    b = ((n + l0) * sxr - sx * sr) / det
    return a, b


def fit_device_models(pairs: DataFrame, latest: DataFrame, holdout: float = 0.2, ridge: float = 5.0) -> DataFrame:
    """Next-hour maximum = this hour's maximum + the fleet's seasonal change
    into the next hour of day + a per-device correction ``a + b * spread``
    (spread = max - mean of this hour), shrunk toward zero so that a device
    with few hourly pairs keeps the seasonal forecast.

    The two coefficients have a closed form in five sums per device, so every
    device model is fitted by one grouped aggregate (training and held-out
    sums side by side) with no per-device Python. The latest ``holdout`` share
    of each device's pairs is scored against persistence (next max = this
    max); the reported coefficients are refitted on all pairs and applied to
    the device's latest hour. The seasonal table has 24 rows and is broadcast.
    """
    flagged = with_holdout(pairs.withColumn("target_hod", F.pmod(utc_hour_of_day(F.col("hour")) + 1, F.lit(24))),
                           holdout)
    delta = seasonal_change(flagged)
    rows = flagged.join(F.broadcast(delta), "target_hod", "left").select(
        "deviceId", "holdout", "max_t", "label",
        (F.col("max_t") - F.col("mean_t")).alias("x"),
        (F.col("label") - F.col("max_t") - F.coalesce("delta", F.lit(0.0))).alias("r"),
    )
    tr = ~F.col("holdout")
    ho = F.col("holdout")

    def s(expr, cond=None):
        return F.sum(F.when(cond, expr) if cond is not None else expr).cast("double")

    one = F.lit(1.0)
    stats = rows.groupBy("deviceId").agg(
        s(one, tr).alias("tn"), s(F.col("x"), tr).alias("tx"), s(F.col("x") ** 2, tr).alias("txx"),
        s(F.col("r"), tr).alias("tr"), s(F.col("x") * F.col("r"), tr).alias("txr"),
        s(one, ho).alias("hn"), s(F.col("x"), ho).alias("hx"), s(F.col("x") ** 2, ho).alias("hxx"),
        s(F.col("r"), ho).alias("hr"), s(F.col("x") * F.col("r"), ho).alias("hxr"), s(F.col("r") ** 2, ho).alias("hrr"),
        s((F.col("max_t") - F.col("label")) ** 2, ho).alias("hpp"),
        s(one).alias("n"), s(F.col("x")).alias("sx"), s(F.col("x") ** 2).alias("sxx"),
        s(F.col("r")).alias("sr"), s(F.col("x") * F.col("r")).alias("sxr"),
    )
    c = {k: F.coalesce(F.col(k), F.lit(0.0)) for k in
         ["tn", "tx", "txx", "tr", "txr", "hn", "hx", "hxx", "hr", "hxr", "hrr", "hpp", "n", "sx", "sxx", "sr", "sxr"]}
    ta, tb = _ridge_2(c["tn"], c["tx"], c["txx"], c["tr"], c["txr"], ridge)
    # Held-out squared error of (a + b x - r), expanded into the held-out sums.
    sse = (c["hn"] * ta * ta + tb * tb * c["hxx"] + c["hrr"] + 2 * ta * tb * c["hx"]
           - 2 * ta * c["hr"] - 2 * tb * c["hxr"])
    scored = (c["hn"] > 0) & (c["tn"] > 0)
    a, b = _ridge_2(c["n"], c["sx"], c["sxx"], c["sr"], c["sxr"], ridge)
    models = stats.select(
        "deviceId",
        c["tn"].cast("long").alias("training_pairs"),
        a.alias("intercept"),
        b.alias("coef_spread"),
        c["hn"].cast("long").alias("holdout_pairs"),
        F.when(scored, F.sqrt(F.greatest(sse, F.lit(0.0)) / c["hn"])).alias("holdout_rmse"),
        F.when(scored, F.sqrt(c["hpp"] / c["hn"])).alias("persistence_rmse"),
    )
    last = latest.select(
        "deviceId", F.col("hour").alias("last_hour"), "max_t", "mean_t",
        F.pmod(utc_hour_of_day(F.col("hour")) + 1, F.lit(24)).alias("target_hod"),
    ).join(F.broadcast(delta), "target_hod", "left")
    joined = last.join(models, "deviceId", "left")
    forecast = (
        F.col("max_t") + F.coalesce("delta", F.lit(0.0))
        + F.coalesce("intercept", F.lit(0.0)) + F.coalesce("coef_spread", F.lit(0.0)) * (F.col("max_t") - F.col("mean_t"))
    )
    return joined.select(
        "deviceId",
        F.coalesce("training_pairs", F.lit(0).cast("long")).alias("training_pairs"),
        "intercept", "coef_spread",
        F.coalesce("holdout_pairs", F.lit(0).cast("long")).alias("holdout_pairs"),
        "holdout_rmse", "persistence_rmse", "last_hour",
        forecast.alias("forecast_next_hour_max"),
    )


def latest_hours(hourly: DataFrame) -> DataFrame:
    """Each device's most recent hour with readings."""
    newest = F.max(F.struct("hour", "max_t", "mean_t")).alias("_w")
    return hourly.groupBy("deviceId").agg(newest).select("deviceId", "_w.hour", "_w.max_t", "_w.mean_t")
