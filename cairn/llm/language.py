"""Language identification by compression: the language whose dictionary makes a text smallest.

Each language gets a Zstandard dictionary of raw text from labelled documents. A text is
compressed in blocks with each dictionary, and its language is the one with the smallest
total. Where the runner-up is nearly as small, the answer is marked as not confident.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.text import fold

UNKNOWN = "und"
# Training is bounded: about this many texts per language, and this many characters of each.
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 40, 600
MAX_LANGUAGES = 500
BLOCK_BYTES = 1 << 11
LEVEL = 9
# The runner-up has to be larger by this part of the smallest size.
MIN_MARGIN = 0.02
HELD_OUT_FOLDS = 5

_LETTER = regex.compile(r"\p{L}")
# Everything in ASCII that isn't a letter becomes a space; characters beyond ASCII stay.
_LETTERS_ONLY = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def letters(text: str) -> bytes:
    return text.lower().encode().translate(_LETTERS_ONLY)


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary per language from a bounded sample of rows with ``text`` and ``lang``, spread over all of them."""
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    # Copies of a text count once, here and in the sample, or else they could leave no room for other texts.
    distinct = rows.select("lang", F.xxhash64("text").alias("hash")).distinct().groupBy("lang").count()
    counts = {row["lang"]: row["count"] for row in distinct.limit(MAX_LANGUAGES + 1).collect()}
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, SAMPLE_TEXTS / n)))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40)
    # Many texts can open with the same header, so the characters come from anywhere in the text.
    start = 1 + F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0)) + 1)
    sample = (
        rows.where(place < share[F.col("lang")])
        .select("lang", F.col("text").substr(start.cast("int"), F.lit(SAMPLE_CHARACTERS)).alias("text"))
        .distinct()
        .orderBy("lang", F.xxhash64("text"))
        .toPandas()
    )
    if missing := counts.keys() - set(sample["lang"]):
        raise ValueError(f"no text was drawn for {sorted(missing)}")
    return {lang: b" ".join(map(letters, texts)) for lang, texts in sample.groupby("lang")["text"]}


class Identifier:
    """Compressors for the dictionaries of several languages."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = sorted(dictionaries)
        self.compressors = []
        for language in self.languages:
            content = zstandard.ZstdCompressionDict(dictionaries[language], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False))

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """The language, how likely it is among the learned ones (0 to 1), and whether the margin is wide enough."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0, False
        data = letters(text)
        parts = [data[at : at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
        sizes = np.array([sum(len(compressor.compress(part)) for part in parts) for compressor in self.compressors], float)
        best = int(sizes.argmin())
        runner_up = np.delete(sizes, best).min(initial=np.inf)
        likely = 1 / np.exp2(np.maximum(sizes[best] - sizes, -1000)).sum()
        return self.languages[best], float(likely), bool(runner_up >= (1 + MIN_MARGIN) * sizes[best])


def identify_languages(documents: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``confident`` for every row.

    A text that is null or has no letter is ``und`` with score 0, as is every text if there
    are no dictionaries. Ties go to the language that comes first in the alphabet.
    """
    shared = documents.sparkSession.sparkContext.broadcast(dictionaries)
    made: list[Identifier] = []

    def predict(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(Identifier(shared.value))
        found = [made[0].identify(text.as_py()) for text in texts]
        languages, scores, confident = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(confident, pa.bool_())],
            ["lang_pred", "score", "confident"],
        )

    column = F.arrow_udf(predict, "struct<lang_pred: string, score: double, confident: boolean>")
    return documents.select("doc_id", column("text").alias("found")).select("doc_id", "found.*")


def languages_query(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents, learned from four fifths of them; the rest is marked ``held_out``."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    held_out = fold("doc_id", HELD_OUT_FOLDS) == 0
    found = identify_languages(documents, learn_dictionaries(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "confident")
