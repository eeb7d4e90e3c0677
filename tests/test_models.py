"""Learning jobs: clustering checked against a brute-force recomputation,
forecasts against a held-out persistence baseline."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from thermolog.plans import models


def _profiles_by_hand(base):
    t = pq.read_table(f"{base}/sensor_readings.parquet").to_pandas()
    t = t[t["temperature"].notna()].copy()
    t["hour"] = pd.to_datetime(t["time"], utc=True).dt.hour
    wide = t.groupby(["deviceId", "hour"])["temperature"].mean().unstack()
    mean = t.groupby("deviceId")["temperature"].mean()
    wide = wide.reindex(columns=range(24))
    return wide.apply(lambda row: row.fillna(mean[row.name]), axis=1)


def test_clusters_are_nearest_center(spark, mid_dir):
    out = models.device_clustering(spark, mid_dir, k=4).toPandas()
    prof = _profiles_by_hand(mid_dir)
    assert set(out["deviceId"]) == set(prof.index)
    centers = {int(r.cluster): np.array(r.center) for r in out.drop_duplicates("cluster").itertuples()}
    for r in out.itertuples():
        x = prof.loc[r.deviceId].to_numpy(dtype=float)
        own = np.linalg.norm(x - centers[r.cluster])
        assert abs(own - r.distance) < 1e-6
        assert all(own <= np.linalg.norm(x - c) + 1e-6 for c in centers.values())


def test_forecast_beats_persistence_on_held_out_hours(spark, mid_dir):
    out = models.temperature_forecast(spark, mid_dir).toPandas()
    scored = out[out["holdout_pairs"] > 0]
    assert len(scored) > 0
    w = scored["holdout_pairs"].to_numpy()
    model = np.sqrt(np.sum(w * scored["holdout_rmse"] ** 2) / w.sum())
    persistence = np.sqrt(np.sum(w * scored["persistence_rmse"] ** 2) / w.sum())
    assert model <= persistence
    assert out["forecast_next_hour_max"].notna().mean() > 0.9
