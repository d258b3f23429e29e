"""Token counts of texts by greedy longest match, without building the tokens.

The vocabulary becomes a trie with failure links.  Where a word leaves the trie, the greedy
matcher would cut off some tokens and go on behind them; both follow from the trie node
alone, so each node stores how many tokens are cut off there and the node to go on from.  A
word is then counted in one pass over its characters, in time linear in its length.

Each word is matched with a leading word marker, as in the vocabulary.  A character that no
token matches alone counts as one token per byte of its UTF-8 form.  Null and blank texts
have no tokens; other columns pass through.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_MARK = "▁"
# Words whose length is remembered per task, and the longest one that is.
CACHED_WORDS = 200_000
CACHED_BYTES = 64
_CHAR_BITS = 21  # code points need 21 bits


class LongestMatch:
    """Trie of a vocabulary whose nodes know the tokens cut off when a match ends there.

    ``step`` maps node and character to the next node, ``cut`` holds the tokens cut off at a
    node, ``back`` the node reached then.  Node 0 is the root.
    """

    def __init__(self, tokens: Iterable[str]):
        self.step: dict[int, int] = {}
        ends, depth, parent, chars = [False], [0], [0], [""]
        alphabet: set[str] = set()
        for token in (*tokens, None):
            # Every known character gets a node of its own, so a match can always go on.
            for text in ([token] if token is not None else sorted(alphabet)):
                node = 0
                for char in text:
                    key = node << _CHAR_BITS | ord(char)
                    if key not in self.step:
                        self.step[key] = len(ends)
                        ends.append(False)
                        depth.append(depth[node] + 1)
                        parent.append(node)
                        chars.append(char)
                    node = self.step[key]
                if token:
                    ends[node] = True
                    alphabet.update(token)
        self.cut, self.back = [0] * len(ends), [0] * len(ends)
        order = sorted(range(1, len(ends)), key=depth.__getitem__)
        for node in order:
            if ends[node]:
                self.cut[node] = 1
            elif not parent[node]:
                self.cut[node] = len(chars[node].encode())
            else:
                up, char = parent[node], ord(chars[node])
                cut, at = self.cut[up], self.back[up]
                while (key := at << _CHAR_BITS | char) not in self.step:
                    cut, at = cut + self.cut[at], self.back[at]
                self.cut[node], self.back[node] = cut, self.step[key]

    def count(self, word: str) -> int:
        """Tokens of one word."""
        step, cut, back = self.step, self.cut, self.back
        node = total = 0
        for char in word:
            code = ord(char)
            while (to := step.get(node << _CHAR_BITS | code)) is None:
                if not node:
                    total += len(char.encode())
                    to = 0
                    break
                total += cut[node]
                node = back[node]
            node = to
        while node:
            total += cut[node]
            node = back[node]
        return total


class _WordLengths(dict):
    """Token count by word, filled on first use; frequent words come early, so it stops when full."""

    def __init__(self, matcher: LongestMatch):
        super().__init__()
        self.matcher = matcher

    def __missing__(self, word: bytes) -> int:
        n = self.matcher.count(WORD_MARK + word.decode("utf-8", "replace"))
        if len(self) < CACHED_WORDS and len(word) <= CACHED_BYTES:
            self[word] = n
        return n


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY_FILE) -> list[str]:
    """Text pieces of a vocabulary file; the folder defaults to the variable TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def token_count(text: Column, matcher: Broadcast) -> Column:
    """Struct of ``n_words`` and ``n_tokens`` of a text column, by a broadcast LongestMatch."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = _WordLengths(matcher.value)
        for batch in batches:
            # Bytes split at exactly the blanks that separate words.
            words = [(value or b"").split() for value in batch.to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array(np.fromiter(map(len, words), np.int64, len(words))),
                 pa.array(np.fromiter((sum(map(lengths.__getitem__, w)) for w in words),
                                      np.int64, len(words)))], ["n_words", "n_tokens"])

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "n_words long, n_tokens long")(text.cast("binary"))


def count_tokens(docs: DataFrame, tokens: Iterable[str], text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` to documents; columns of these names are replaced.

    The trie is broadcast: its size is that of the vocabulary, whatever the documents.
    """
    matcher = docs.sparkSession.sparkContext.broadcast(LongestMatch(tokens))
    return docs.withColumn("_counts", token_count(F.col(text), matcher)) \
        .withColumns({n: F.col(f"_counts.{n}") for n in ("n_words", "n_tokens")}).drop("_counts")


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Word and token counts of every row of ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, read_vocabulary(tokenizer_dir)).select("doc_id", "n_words", "n_tokens")
