from cairn.llm.ngram_join import similar_documents
from tests.llm.conftest import all_pairs, prose


def test_groups_equal_all_pairs(spark):
    texts = []
    for group in range(5):
        words = prose(group, 150).split()
        for copy in range(24):
            # The same few changes occur in many copies, some of which end up just under the limit.
            changed = list(words)
            for i in range(copy % 6):
                changed[(i * 29 + copy % 3 * 7) % 150] = f"new{copy % 4}"
            texts.append(" ".join(changed[copy % 5 :]))
    passage = prose(90, 60)
    texts += [f"{prose(100 + i, 30)} {passage}" for i in range(30)]
    texts += ["one two", "One  TWO", "one", "a b c d", "a b c d e", "", " "]
    expected = all_pairs(texts, 4, 85)
    found = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert 40 < len(set(expected.values())) < len(texts) - 50


def test_groups_of_given_documents_equal_all_pairs(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = documents.select("doc_id", "text").orderBy("doc_id").collect()
    expected = all_pairs([r.text or "" for r in rows], 4, 85)
    found = {r.doc_id: r.component_id for r in similar_documents(documents).collect()}
    assert found == {rows[i].doc_id: rows[least].doc_id for i, least in expected.items()}


def test_odd_rows(odd_documents, no_documents):
    found = similar_documents(odd_documents).collect()
    assert len(found) == odd_documents.count()
    groups = {r.doc_id: (r.component_id, r.n_shingles > 0) for r in found if r.doc_id}
    assert groups[2] == groups[3] == (1, True) and groups[8] == (7, True)
    assert groups[4] == (4, False) and groups[5] == (5, False) and groups[6] == (6, False)
    assert sorted(r.component_id or 0 for r in found if r.doc_id is None) == [0, 10]
    assert similar_documents(no_documents).count() == 0
