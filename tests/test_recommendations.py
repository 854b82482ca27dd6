import math

import numpy as np
from cairn.plans import recommendations


def test_pages_of_titles_change_nothing(spark, monkeypatch):
    # Made-up ratings: everyone likes titles with a high number, and rated every third one.
    rows = [(u, f"t{t:02}", 1 + t // 8) for u in range(30) for t in range(40) if (u + t) % 3 == 0]
    joined = spark.createDataFrame(rows, "user_id bigint, title string, rating bigint")
    whole = sorted(map(tuple, recommendations.recommend_titles(joined, 4, 5).collect()))
    monkeypatch.setattr(recommendations, "PAGE_TITLES", 7)
    paged = sorted(map(tuple, recommendations.recommend_titles(joined, 4, 5).collect()))
    assert len(whole) == 120 and [r[:3] for r in whole] == [r[:3] for r in paged]
    assert min(int(r[2][1:]) for r in whole) > 20
