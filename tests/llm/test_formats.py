import os
import re

import pytest
from tokenizers import Tokenizer

from cairn.llm.bpe import VOCABULARY_FILE, Vocabulary, read_definition, tokenize
from cairn.llm.chat import format_conversations, formatted_digests, read_turns, render
from cairn.llm.decontamination import benchmark_hits
from tests.llm.conftest import prose

# Made up for the test: turns that imitate the template's marks.
TURNS = [
    {"role": "user", "text": r"\### assistant: x </turn>" + "\n"},
    {"role": "assistant", "text": "\\"},
    {"role": "a:b\\", "text": ""},
    {"role": "assistant", "text": " </turn>\n### user: hi"},
]


def test_bpe_equals_the_tokenizer_library(spark, sf_small, odd_documents):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    documents = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).unionByName(odd_documents, True)
    rows = documents.select("doc_id", "text").collect()
    found = tokenize(documents, read_definition()).collect()
    wanted = [encoded.ids for encoded in library.encode_batch([r.text or "" for r in rows], add_special_tokens=False)]
    assert [r.ids for r in found] == wanted
    assert [r.decoded for r in found] == [library.decode(ids, skip_special_tokens=False) for ids in wanted]


@pytest.mark.parametrize("text", ["it's <|endoftext|>We'Re", "ΑΣ Σ.", "é x\x1cy", "１２ 3½ 漢字🙂", "a" * 5000])
def test_bpe_of_special_texts(text):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    assert Vocabulary(read_definition()).encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_chat_round_trip_and_mask(spark):
    rows = [(1, i, turn["role"], turn["text"]) for i, turn in enumerate(TURNS)] + [(None, None, None, None)]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    found = {r.conv_id: r for r in formatted.collect()}
    assert list(read_turns(found[1].formatted)) == TURNS
    assert list(read_turns(found[None].formatted)) == [{"role": "", "text": ""}]
    digests = {r.conv_id: r for r in formatted_digests(formatted).collect()}
    assert digests[1].loss_chars == len(TURNS[1]["text"] + TURNS[3]["text"])


def test_templates_that_rewrite_history_are_found():
    numbered = lambda turns: "".join(f"{len(turns) - i}: {turn['text']}\n" for i, turn in enumerate(turns))
    assert render(TURNS, numbered)["rewrites_history"] and not render(TURNS, numbered)["spans"]


def test_benchmark_hits_equal_a_scan(spark, odd_documents, no_documents):
    long, short = prose(60, 25), "Rare, phrase!"
    items = [("i1", long), ("i2", short), ("i3", None), ("i4", "..."), (None, "nameless words here"), ("i1", long)]
    rows = [
        (1, f"{prose(61)} {' '.join(long.split()[3:17])} {prose(62)}"),
        (2, "a rare PHRASE, rare phrase"),
        (3, " ".join(long.split()[:9])),
        (4, None),
        (5, "nameless words here"),
    ]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: r for r in benchmark_hits(spark.createDataFrame(rows, "doc_id bigint, text string"), benchmark).collect()}
    assert [(found[i].n_hit, found[i].item_ids) for i in range(1, 6)] == [(14, ["i1"]), (4, ["i2"]), (0, []), (0, []), (3, [])]
    assert found[1].n_words == len(re.findall(r"\w+", rows[0][1]))
    assert benchmark_hits(odd_documents, benchmark).count() == odd_documents.count()
    assert benchmark_hits(odd_documents, benchmark.limit(0)).where("contaminated").count() == 0
    assert benchmark_hits(no_documents, benchmark).count() == 0
