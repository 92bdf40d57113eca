"""k-means segments recover planted groups."""

import numpy as np

from retailflow.operators import segments as s


def test_planted_segments_are_recovered(spark):
    rng = np.random.default_rng(5)
    centres = [(5, 2, 1.0), (200, 1, 0.2), (30, 40, 20.0), (100, 10, 5.0), (1, 80, 60.0)]
    rows = []
    for g, (r, f, m) in enumerate(centres):
        for i in range(40):
            rows.append((f"c{g}_{i}", int(r + rng.integers(0, 3)), int(f + rng.integers(0, 2)), float(m + rng.random() * 0.1)))
    features = spark.createDataFrame(rows, "customer_id string, recency_days int, frequency bigint, monetary double")
    model = s.fit_segments(features, k=5, seed=42, max_iter=20)
    segmented = s.assign_segments(model, features).collect()
    by_group = {}
    for r in segmented:
        by_group.setdefault(r.customer_id.split("_")[0], set()).add(r.segment)
    assert all(len(v) == 1 for v in by_group.values())
    assert len({next(iter(v)) for v in by_group.values()}) == 5
    profiles = s.segment_profiles(s.assign_segments(model, features)).collect()
    assert sum(p.n_customers for p in profiles) == 200


def test_each_customer_nearest_to_own_segment_mean(spark):
    rng = np.random.default_rng(11)
    rows = [(f"c{i}", int(rng.integers(0, 300)), int(rng.integers(1, 50)), float(rng.random() * 30)) for i in range(300)]
    features = spark.createDataFrame(rows, "customer_id string, recency_days int, frequency bigint, monetary double")
    seg = s.assign_segments(s.fit_segments(features), features).collect()
    x = np.array([[r.recency_days, r.frequency, r.monetary] for r in seg], dtype=float)
    x = x / x.std(axis=0, ddof=1)
    labels = np.array([r.segment for r in seg])
    means = {k: x[labels == k].mean(axis=0) for k in set(labels)}
    for point, label in zip(x, labels):
        dists = {k: float(((point - c) ** 2).sum()) for k, c in means.items()}
        assert dists[label] <= min(dists.values()) + 1e-9
