import itertools
import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, keys string"


def prose(seed: int, n: int = 80) -> str:
    """Made-up words, different for every seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(n))


def all_pairs(texts: list[str], length: int, percent: int) -> dict[int, int]:
    """The smallest index reachable from each text by links of similar shingle sets, found by comparing every two of them."""
    sets = []
    for text in texts:
        words = text.lower().split()
        sets.append({tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set())
    group = list(range(len(texts)))
    pairs = itertools.combinations(range(len(texts)), 2)
    links = [(a, b) for a, b in pairs if sets[a] and not sets[a].isdisjoint(sets[b]) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return dict(enumerate(group))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, tiny, repeated and very long texts, a null id, and a column named like an internal one."""
    base = prose(1).split()
    near = " ".join([*base[:40], "changed", *base[41:]])
    rows = [
        (1, " ".join(base), "a", "x"),
        (2, near, "a", None),
        (3, " ".join(base).replace(" ", " \n"), "a", "x"),
        (4, None, None, None),
        (5, "", "b", ""),
        (6, " ", "b", ""),
        (7, "One", "b", ""),
        (8, "one", "b", ""),
        (9, prose(2, 30_000), "b", ""),
        (10, prose(3), "b", ""),
        (10, prose(3), "b", ""),
        (None, prose(4), "a", ""),
        (None, prose(3), "a", ""),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
