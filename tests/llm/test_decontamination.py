import random

from cairn.llm.decontamination import benchmark_hits
from cairn.llm.exact_duplicates import DigestIndex


def test_hits_equal_a_full_scan(spark):
    """Few different words, so that shingles repeat within and across items and documents."""
    rng = random.Random(5)
    text = lambda n: [rng.choice("a b c d".split()) for _ in range(n)]
    items = [text(n) for n in (1, 2, 3, 7, 9, 10, 11, 12, 14, 30)]
    documents = [text(rng.randint(0, 60)) for _ in range(80)]
    for document in documents[::3]:
        item = rng.choice(items)
        at, start = rng.randint(0, len(document)), rng.randint(0, max(0, len(item) - 10))
        document[at:at] = item[start : start + 10]
    expected = {}
    for i, document in enumerate(documents):
        hit, found = set(), set()
        for j, item in enumerate(items):
            length = min(10, len(item))
            windows = {tuple(item[k : k + length]) for k in range(len(item) - length + 1)}
            for at in range(len(document) - length + 1):
                if tuple(document[at : at + length]) in windows:
                    hit.update(range(at, at + length))
                    found.add(str(j))
        expected[i] = (len(document), len(hit), sorted(found), bool(hit))
    table = lambda texts, key: spark.createDataFrame([(i, "-".join(t)) for i, t in enumerate(texts)], f"{key} bigint, text string")
    result = benchmark_hits(table(documents, "doc_id"), table(items, "item_id")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in result} == expected


def test_an_index_keeps_its_number_of_buckets(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("cairn.llm.exact_duplicates.BUCKET_DIGESTS", 10)
    texts = lambda first, last: spark.range(first, last).selectExpr("id doc_id", "concat('text ', id) text")
    DigestIndex(spark, f"{scratch_dir}/index", buckets=2).add(texts(0, 45))
    index = DigestIndex(spark, f"{scratch_dir}/index")
    assert index.add(texts(40, 200)).where("keep_id = doc_id").count() == 160 and index.entries().count() == 200
    assert "5 buckets" in spark.sql(f"DESCRIBE EXTENDED {index.table}").where("col_name = 'Num Buckets'").selectExpr("concat(data_type, ' buckets')").first()[0]
