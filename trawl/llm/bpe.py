"""Byte-level BPE: encode whole texts to token ids with character offsets, and decode ids to bytes.

A rank file lists the vocabulary as base64 tokens with ranks.  The tokenizers library works on
characters, so every byte is written as one printable character; decoding looks the characters up
in the same table, which also puts characters together again that were split over tokens.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trawl.llm.common import documents

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Texts are split into these pieces, and no token crosses them: contractions, letters, digits, other marks, white space.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
MAX_CACHED_PIECES = 300_000
MAX_CACHED_CHARACTERS = 8_000_000
SLICE = 500  # texts whose tokens are held at a time


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where Latin-1 prints it, else one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def tokenizer_json(ranks: dict[bytes, int]) -> str:
    """Definition of a tokenizer for single pieces that merges as the ranks say: always the pair whose joint token ranks lowest.

    Every way to put a token together from two others is a merge, in the order of the token's rank.
    """
    table = byte_characters()
    written = {token: "".join(table[b] for b in token) for token in ranks}
    merges = [
        [written[token[:cut]], written[token[cut:]]]
        for token, _ in sorted(ranks.items(), key=lambda item: item[1])
        for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks
    ]
    return json.dumps({
        "version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None, "post_processor": None,
        "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False},
        "decoder": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False},
        "model": {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None, "end_of_word_suffix": None,
                  "fuse_unk": False, "byte_fallback": False, "ignore_merges": True, "vocab": {written[t]: r for t, r in ranks.items()}, "merges": merges},
    })


def byte_table(tokenizer: Tokenizer) -> list[bytes]:
    """Bytes of every token id."""
    value = {c: b for b, c in enumerate(byte_characters())}
    tokens: list[bytes] = [b""] * (max(tokenizer.get_vocab().values()) + 1)
    for token, i in tokenizer.get_vocab().items():
        tokens[i] = bytes(value[c] for c in token)
    return tokens


def slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same rows in short arrays, so that results don't pile up."""
    for batch in batches:
        for at in range(0, max(1, len(batch)), SLICE):
            yield batch.slice(at, SLICE)


class PieceIds(dict):
    """Token ids of text pieces, as int32 bytes; the library encodes the pieces not met before."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.characters = 0

    def encode(self, text: str) -> np.ndarray:
        pieces = SPLIT.findall(text)
        if len(self) > MAX_CACHED_PIECES or self.characters > MAX_CACHED_CHARACTERS:
            self.clear()
            self.characters = 0
        if new := [p for p in set(pieces) if p not in self]:
            for piece, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
                self[piece] = np.array(found.ids, np.int32).tobytes()
                self.characters += len(piece)
        return np.frombuffer(b"".join(map(self.__getitem__, pieces)), np.int32)


def character_spans(text: str, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last code point of tokens that take ``sizes`` bytes of ``text`` one after another.

    A token that holds part of a character spans that whole character.
    """
    begins = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
    character = np.cumsum(begins, dtype=np.int32) - 1
    ends = np.cumsum(sizes)
    return character[ends - sizes], character[ends - 1] + 1


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", into: str = "tokens", offsets: bool = True) -> DataFrame:
    """Add a struct with ``ids`` and, if asked for, ``starts`` and ``ends`` of each token in code points.

    Null texts count as empty.  An existing column named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json(ranks))
    fields = ["ids", "starts", "ends"] if offsets else ["ids"]

    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(shared.value)
        pieces, sizes = PieceIds(tokenizer), np.array([len(t) for t in byte_table(tokenizer)])
        for batch in slices(texts):
            values = [v or "" for v in batch.to_pylist()]
            ids = [pieces.encode(v) for v in values]
            columns = [ids]
            if offsets:
                columns += zip(*(character_spans(v, sizes[i]) for v, i in zip(values, ids, strict=True)), strict=True) if values else [[], []]
            bounds = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate([np.zeros(0, np.int32), *c]), pa.int32())) for c in columns]
            yield pa.StructArray.from_arrays(lists, fields)

    kind = "struct<" + ", ".join(f"{f}: array<int>" for f in fields) + ">"
    return docs.withColumn(into, F.arrow_udf(encode, kind)(F.col(text)))


def decode_ids(rows: DataFrame, ranks: dict[bytes, int], ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that a list of token ids stands for; unknown ids raise an error, a null list gives null."""
    shared = rows.sparkSession.sparkContext.broadcast(byte_table(Tokenizer.from_str(tokenizer_json(ranks))))

    def decode(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.array(shared.value, object)
        for batch in slices(lists):
            found = (v.values for v in batch)
            yield pa.array([None if v is None else b"".join(table[v.to_numpy(zero_copy_only=False)].tolist()) for v in found], pa.binary())

    return rows.withColumn(into, F.arrow_udf(decode, "binary")(F.col(ids)))


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both and of the tokens' places in the text.

    One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``, and ``offsets_sha256`` over the first code points
    of all tokens, then the code points past each token's last, joined by commas.  The rank file is read from
    ``tokenizer_dir``, by default the folder in the environment variable TOKENIZER_DIR.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    tokens = encode_texts(documents(spark, folder).select("doc_id", "text"), ranks).select("doc_id", "tokens.*")
    digest = lambda *lists: F.sha2(F.concat_ws(",", *(F.col(c).cast("array<string>") for c in lists)), 256)
    return decode_ids(tokens, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), digest("starts", "ends").alias("offsets_sha256"),
    )
