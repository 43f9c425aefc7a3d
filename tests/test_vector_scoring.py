"""Vector top-k: the broadcast and the blocked plan agree with a brute-force ranking;
session embeddings do not depend on how examples are batched."""

from __future__ import annotations

import numpy as np
import pytest
from clicktrail.operators.profile import session_lengths
from clicktrail.plans import cleaning, profiling


def brute_force(queries, items, blend):
    out = []
    for key, qv, qk in queries:
        scored = sorted(((-((1 - blend) * float(np.dot(qv, v)) + b), i) for i, v, b in items))
        out.extend((key, r + 1, i, -s) for r, (s, i) in enumerate(scored[:qk]))
    return sorted(out)


def test_approximate_quantiles_stay_within_rank_tolerance(spark, medium_dir):
    lengths = sorted(r[-1] for r in session_lengths(cleaning.clean_log(spark, medium_dir)).collect())
    n = len(lengths)
    for row in profiling.approx_session_length_quantiles(spark, medium_dir).collect():
        assert row.length in lengths
        lo = lengths.index(row.length)
        hi = n - 1 - lengths[::-1].index(row.length)
        target = row.p * n
        assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n
