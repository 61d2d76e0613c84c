"""Token counts of whole texts, as an existing tokenizer gives them.

The tokenizer drops white space, so no token spans it: a text's count is the sum
of its words' counts. Long texts are thereby split at safe places, and a word is
encoded once however often it occurs. Only counts leave the Arrow function.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidings.llm.storage import corpus_table
from tidings.llm.words import Words, sliced, split_words

#: Bytes of distinct words encoded in one call.
BATCH_BYTES = 1 << 18
#: Words whose counts a Python worker remembers.
REMEMBERED = 1_000_000
#: Tokens that fit a training window.
LIMIT = 2048


class WordCounter:
    """Counts tokens word by word; ``definition`` is the tokenizer's JSON."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"   # Spark already runs a worker on each core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.known: dict[int, int] = {}
        alone, together = self.encoded(["a", "b"]), self.encoded([" a \n b "])
        if sum(alone) != together[0]:
            raise ValueError("this tokenizer gives white space tokens of its own, so words can't be counted apart")

    def encoded(self, texts: list[str]) -> list[int]:
        return [len(found) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: Words, hashes: np.ndarray, first: np.ndarray) -> None:
        """Encode words that aren't known, in batches of about equal bytes."""
        sizes = np.cumsum(words.ends[first] - words.starts[first])
        for part in np.split(np.arange(len(first)), np.flatnonzero(np.diff(sizes // BATCH_BYTES)) + 1):
            texts = [words.data[words.starts[k]:words.ends[k]].tobytes().decode("utf-8", "replace") for k in first[part]]
            self.known.update(zip(hashes[part].tolist(), self.encoded(texts)))

    def counts(self, texts: pa.Array) -> np.ndarray:
        found = [np.empty(0, dtype=np.int64)]
        for low, high in sliced(texts):
            words = split_words(texts.slice(low, high - low))
            hashes, first, places = np.unique(words.hashes(lower=False), return_index=True, return_inverse=True)
            if len(self.known) > REMEMBERED:
                self.known.clear()
            new = np.array([value not in self.known for value in hashes.tolist()], dtype=bool)
            if new.any():
                self._learn(words, hashes[new], first[new])
            each = np.array([self.known[value] for value in hashes.tolist()], dtype=np.int64)
            sums = np.concatenate([[0], np.cumsum(each[places])]).astype(np.int64)
            found.append(sums[words.rows[1:]] - sums[words.rows[:-1]])
        return np.concatenate(found)


@lru_cache(maxsize=1)
def word_counter(definition: str) -> WordCounter:
    """One counter for each Python worker, kept between tasks."""
    return WordCounter(definition)


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Tokens of a whole text without added special tokens; a null text counts as empty.

    The file is read where the job is set up, so executors need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(word_counter(definition).counts(texts), pa.int64())

    return count(text.cast("binary"))


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training window."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (corpus_table(spark, base_dir, "documents")
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    token_count(F.col("text"), path).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > LIMIT))
