"""Exact byte-level BPE encoding and decoding by per-prefix dynamic programming.

The last token of every prefix of a word is unique: it is the one vocabulary
entry ending there that is compatible with the last token of the prefix before
it. An Aho-Corasick automaton lists the entries that end at each position, a
pair test decides compatibility, and the back-pointers from the end of the word
spell its ids. The cost is linear in the length of the word, so a word of a
million letters is no special case.

Token ids travel as packed little-endian unsigned 32-bit integers in a binary
column, the form training shards are written in.
"""

from __future__ import annotations

import gc
import json
import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.batches import short_batches

TOKENIZER_FILE = "byte_bpe_50k.json"

# How byte-level tokenizers cut a text into words before merging.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                r"|\s+(?!\S)|\s+")

# A text whose only white space is blanks and line feeds can be cut, without
# changing its words, wherever such white space begins.
OTHER_SPACE = re.compile("[\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029"
                         "\u202f\u205f\u3000]")
RUNS = re.compile(r"[ \n]*[^ \n]+|[ \n]+")

# Words kept per Python worker with their ids; the store starts anew when full.
WORDS_KEPT = 400_000
PAIRS_KEPT = 500_000
LONGEST_KEPT_WORD = 40


def byte_alphabet() -> dict[int, str]:
    """The printable letter that stands for each byte in a vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in printable}
    for shift, b in enumerate(b for b in range(256) if b not in letters):
        letters[b] = chr(256 + shift)
    return letters


class ByteBpe:
    """A vocabulary with its merge rules; encodes and decodes texts."""

    def __init__(self, definition: str):
        """``definition`` is the JSON text of a byte-level BPE tokenizer file."""
        parsed = json.loads(definition)
        self.ids: dict[str, int] = parsed["model"]["vocab"]
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.rank: dict[int, int] = {}
        for rank, merge in enumerate(parsed["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = (self.ids[left], self.ids[right])
            merged = self.ids[left + right]
            self.merge_rank[pair] = rank
            self.parts[merged] = pair
            self.rank[merged] = rank
        self.special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        self.reset()

    def reset(self) -> None:
        self.automaton = self.bytes_of = None
        self.words: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}

    def __getstate__(self) -> dict:
        state = dict(self.__dict__)
        state.update(automaton=None, bytes_of=None, words={}, pairs={})
        return state

    def prepare_decoding(self) -> None:
        """Build the table of each token's bytes once per process."""
        byte_of = {letter: bytes([b]) for b, letter in byte_alphabet().items()}
        self.bytes_of = {i: b"".join(byte_of[c] for c in token) for token, i in self.ids.items()
                         if all(c in byte_of for c in token)}
        self.bytes_of.update((i, content.encode()) for content, i in self.special.items())

    def prepare_encoding(self) -> None:
        """Build the automaton and the splitters once per process."""
        gc.collect()  # what earlier jobs have left in this process
        letters = byte_alphabet()
        self.letters = "".join(letters[b] for b in range(256))
        self.split_words = regex.compile(WORD_PATTERN).findall
        self.split_special = (regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
            .split if self.special else lambda text: [text])
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            if token not in self.special:
                self.automaton.add_word(token, (i, len(token)))
        self.automaton.make_automaton()

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joint bytes of two tokens gives the two again.

        It fails exactly when a piece at the end of ``left`` and a piece at the
        start of ``right`` merge before either is merged into its own token. Of
        equal merges the leftmost comes first, hence the two comparisons.
        """
        starts = []
        piece, absorbed = right, len(self.rank)
        while True:
            starts.append((piece, absorbed))
            if piece not in self.parts:
                break
            absorbed, piece = self.rank[piece], self.parts[piece][0]
        result = True
        piece, absorbed = left, len(self.rank)
        while result:
            for start, start_absorbed in starts:
                rank = self.merge_rank.get((piece, start))
                if rank is not None and rank < absorbed and rank <= start_absorbed:
                    result = False
                    break
            if piece not in self.parts:
                break
            absorbed, piece = self.rank[piece], self.parts[piece][1]
        if len(self.pairs) >= PAIRS_KEPT:
            self.pairs.clear()
        self.pairs[left << 32 | right] = result
        return result

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word: the last token of each prefix, then the way back."""
        letters = word.encode().decode("latin-1").translate(self.letters)
        if letters in self.ids and letters not in self.special:
            return [self.ids[letters]]
        pairs, compatible = self.pairs, self.compatible
        last: list[int | None] = [None] * len(letters)
        back = [0] * len(letters)
        for end, (token, length) in self.automaton.iter(letters):
            if last[end] is None:
                start = end - length
                if start >= 0:
                    before = last[start]
                    fits = pairs.get(before << 32 | token)
                    if not (compatible(before, token) if fits is None else fits):
                        continue
                last[end], back[end] = token, start
        ids, end = [], len(letters) - 1
        while end >= 0:
            ids.append(last[end])
            end = back[end]
        ids.reverse()
        return ids

    def pack(self, run: str) -> bytes:
        """Packed ids of a run of words, remembered unless it is very long."""
        ids = [i for word in self.split_words(run) for i in self.encode_word(word)]
        packed = array("I", ids).tobytes()
        if len(run) <= LONGEST_KEPT_WORD:
            if len(self.words) >= WORDS_KEPT:
                self.words.clear()
            self.words[run] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a text; special tokens in it keep their own id."""
        if not text:
            return b""
        if self.automaton is None:
            self.prepare_encoding()
        known, pack = self.words.get, self.pack
        packed = []
        for i, part in enumerate(self.split_special(text)):
            if i % 2:
                packed.append(self.special[part].to_bytes(4, "little"))
            else:
                split = self.split_words if OTHER_SPACE.search(part) else RUNS.findall
                packed += [known(run) or pack(run) for run in split(part)]
        return b"".join(packed)

    def decode(self, packed: bytes | None) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        if not packed:
            return ""
        if self.bytes_of is None:
            self.prepare_decoding()
        ids = memoryview(packed).cast("I")
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def load_tokenizer(path: str | None = None) -> ByteBpe:
    """Read a tokenizer file, by default the 50k one in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        return ByteBpe(file.read())


def token_functions(spark: SparkSession, tokenizer: ByteBpe):
    """(encode, decode) as column functions: text to packed ids and back.

    The vocabulary file's fixed size bounds what is broadcast. Null or empty
    texts have no ids; null or empty ids decode to the empty text.
    """
    short_batches(spark)
    shared = spark.sparkContext.broadcast(tokenizer)

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = shared.value
        for part in texts:
            yield pd.Series([bpe.encode(text) for text in part], dtype=object)

    @F.pandas_udf("string")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = shared.value
        for part in ids:
            yield pd.Series([bpe.decode(packed) for packed in part], dtype=object)

    return encode, decode


def token_count(packed_ids: Column) -> Column:
    """Number of ids in a packed column."""
    return (F.octet_length(packed_ids) / 4).cast("long")


def encode_documents(docs: DataFrame, tokenizer: ByteBpe, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (packed) and ``n_tokens`` in place of like-named columns."""
    encode, _ = token_functions(docs.sparkSession, tokenizer)
    return (docs.withColumn("token_ids", encode(F.col(text)))
            .withColumn("n_tokens", token_count(F.col("token_ids"))))


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document, decode the ids again, and digest both.

    One row per document: number of tokens, SHA-256 of the packed ids and of the
    decoded text. A null text counts as empty.
    """
    tokenizer = load_tokenizer()
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    encoded = encode_documents(docs, tokenizer)
    _, decode = token_functions(spark, tokenizer)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode(decode("token_ids"), "UTF-8"), 256).alias("decoded_sha256"))
