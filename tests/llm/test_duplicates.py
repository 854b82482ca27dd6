import os

import pyarrow as pa

from cairn.llm.components import connected_components
from cairn.llm.exact_duplicates import EXACT_DUPLICATES_SQL, DigestIndex, drop_exact_duplicates, exact_duplicates_query
from cairn.llm.near_duplicates import near_duplicates
from cairn.llm.repeated_passages import _digests, drop_repeated_passages, repeated_passages
from tests.llm.conftest import all_pairs, prose
from tests.oracle import assert_matches


def test_exact_duplicates_match_reference_sql(spark, sf_small):
    assert_matches(exact_duplicates_query(spark, sf_small), EXACT_DUPLICATES_SQL, sf_small)


def test_digest_index_remembers_texts_and_repeats_its_answers(spark, scratch_dir):
    index = DigestIndex(spark, os.path.join(scratch_dir, "index"), buckets=4)
    first = spark.createDataFrame([(5, "a b"), (6, "a  b"), (7, "c")], "doc_id bigint, text string")
    later = spark.createDataFrame([(1, "a\nb"), (2, "d"), (3, "d")], "doc_id bigint, text string")
    for _ in range(2):
        assert {r.doc_id: r.keep_id for r in index.add(first).collect()} == {5: 5, 6: 5, 7: 7}
    assert {r.doc_id: (r.keep_id, r.kept) for r in index.add(later).collect()} == {1: (5, False), 2: (2, True), 3: (2, False)}
    assert index.entries().count() == 3


def test_exact_duplicates_of_odd_rows(spark, odd_documents, no_documents, scratch_dir):
    kept = drop_exact_duplicates(odd_documents, DigestIndex(spark, os.path.join(scratch_dir, "odd"), buckets=4))
    assert kept.columns == odd_documents.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 2, 4, 6, 7, 8, 9, 10]
    assert DigestIndex(spark, os.path.join(scratch_dir, "none"), buckets=4).add(no_documents).count() == 0


def test_near_duplicates_equal_all_pairs(spark):
    texts = []
    for group in range(6):
        words = prose(group, 60).split()
        for copy in range(5):
            changed = list(words)
            for i in range(copy):
                changed[(i * 17 + copy * 5) % 60] = f"new{group}{copy}{i}"
            texts.append(" ".join(changed))
    expected = all_pairs(texts, 5, 75)
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert len(set(expected.values())) < len(texts)


def test_near_duplicates_of_given_documents_equal_all_pairs(spark, sf_small):
    documents = spark.read.parquet(f"{sf_small}/documents.parquet")
    rows = documents.select("doc_id", "text").orderBy("doc_id").collect()
    expected = all_pairs([r.text or "" for r in rows], 5, 75)
    found = {r.doc_id: r.component_id for r in near_duplicates(documents).collect()}
    assert found == {rows[i].doc_id: rows[least].doc_id for i, least in expected.items()}


def test_near_duplicates_of_odd_rows(odd_documents, no_documents):
    found = near_duplicates(odd_documents).collect()
    assert len(found) == odd_documents.count()
    groups = {r.doc_id: (r.component_id, r.n_shingles > 0) for r in found if r.doc_id}
    assert groups[2] == groups[3] == (1, True) and groups[8] == (7, True)
    assert groups[4] == (4, False) and groups[5] == (5, False) and groups[6] == (6, False)
    assert sorted(r.component_id or 0 for r in found if r.doc_id is None) == [0, 10]
    assert near_duplicates(no_documents).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101), (7, 7)], "x bigint, y bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, 101: 100}


def test_repeated_passages_survive_shifts(spark):
    shared = prose(50, 80)
    rows = [(1, f"{prose(51)} {shared} {prose(52)}"), (2, f"zz {prose(53, 33)} {shared}"), (3, prose(54, 200)), (4, None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    (found,) = repeated_passages(documents).collect()
    assert (found.doc_id, found.first_doc_id) == (2, 1)
    assert rows[1][1].encode()[found.start : found.end].decode() in shared and found.n_words > 60
    cleaned = {r.doc_id: r.text for r in drop_repeated_passages(documents).collect()}
    assert cleaned[1] == rows[0][1] and cleaned[3] == rows[2][1] and cleaned[4] is None
    assert len(cleaned[2].split()) < 60


def test_every_passage_of_51_words_is_found(spark):
    rows = []
    for i in range(300):
        shared = prose(1000 + i, 51)
        rows += [(i, f"{prose(2000 + i, 20)} {shared} {prose(3000 + i, 20)}"), (1000 + i, f"{prose(4000 + i, 23)} {shared} {prose(5000 + i, 9)}")]
    # A passage of one word that is repeated over and over.
    rows += [(900, f"{prose(70)} {'again ' * 51}{prose(71)}"), (1900, f"{prose(72)} {'again ' * 51}{prose(73)}")]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.first_doc_id, r.doc_id) for r in found} == {(i, 1000 + i) for i in [*range(300), 900]}


def test_a_repeated_passage_comes_from_one_document(spark):
    a, b, c, d = (prose(seed, 14) for seed in range(60, 64))
    rows = [(1, f"{a} {b}"), (2, f"{b} {c}"), (3, f"{c} {d}"), (4, f"{a} {b} {c} {d}")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert repeated_passages(documents).count() == 0
    assert {r.doc_id: r.text for r in drop_repeated_passages(documents).collect()} == dict(rows)


def test_repeated_passages_of_odd_rows(odd_documents, no_documents):
    # Text 3 has other white space between all words, so no chunk of it is the same.
    assert {r.doc_id for r in repeated_passages(odd_documents).collect()} == {2}
    assert drop_repeated_passages(odd_documents).columns == odd_documents.columns
    assert repeated_passages(no_documents).count() == 0


def test_a_document_sends_each_digest_once():
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["again and " * 400] * 2})
    (sent,) = _digests([batch])
    digests = sent["digest"].to_pylist()
    assert sent.schema.names == ["digest"] and len(digests) == 2 * len(set(digests))
