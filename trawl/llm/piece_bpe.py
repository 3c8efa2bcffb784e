"""SentencePiece BPE: encode whole texts to piece ids by a table of prefixes, and decode ids to text.

The BPE encoding of a text without its last piece is itself the encoding of that shorter text.  So
one entry for every prefix is enough: the last piece of its encoding, which is unique.  An automaton over the
vocabulary finds all pieces that end at a position.  The right one is the piece that fits the last piece
of the prefix before it: merging the two from their characters gives the same two again.  Following the
entries back from the end of the text gives the ids.

Merges never join characters that no piece holds side by side, so the table is built for one stretch between
such places at a time, and short stretches are remembered.  A worker process keeps what it remembers for its later tasks.
"""

from __future__ import annotations

import math
import os
from array import array
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from trawl.llm.common import documents

MODEL_FILE = "piece_bpe_32k.model"
PAIR_BITS = 22
MAX_CACHED, MAX_CACHED_LENGTH = 300_000, 40  # stretches of text, and characters of each
MAX_CACHED_PAIRS = 1_000_000


class PieceVocabulary:
    """Pieces of a BPE model with their ranks; of two possible merges the one with the lower rank comes first."""

    def __init__(self, library: SentencePieceProcessor):
        ids = range(library.get_piece_size())
        self.ids = {library.id_to_piece(i): i for i in ids if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))}
        self.pieces = {i: piece for piece, i in self.ids.items()}
        self.ranks = {piece: -library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = {int(library.id_to_piece(i)[1:-1], 16): i for i in ids if library.is_byte(i)}
        times = Counter(self.ranks.values())
        self.tied = {rank for rank, n in times.items() if n > 1}
        self.edges: dict[int, tuple | None] = {}

    def merge(self, text: str) -> Iterator[tuple[float, list[str]]]:
        """Join neighbours from single characters on, lowest rank first and then leftmost, as BPE is defined.

        Gives the parts after each merge, with its rank.
        """
        parts = list(text)
        yield -math.inf, parts
        while found := [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]:
            rank, at = min(found)
            parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2:]]
            yield rank, parts

    def edges_of(self, piece: int) -> tuple | None:
        """The first and the last part of a piece as it is merged, each with the ranks between which it is there.

        None if the piece's merges don't come in the order of their ranks.
        """
        if piece not in self.edges:
            steps = list(self.merge(self.pieces[piece]))
            ranks = [rank for rank, _ in steps] + [math.inf]
            self.edges[piece] = None
            if all(a < b for a, b in zip(ranks, ranks[1:])) and not self.tied.intersection(ranks[1:-1]) and len(steps[-1][1]) == 1:
                self.edges[piece] = tuple(
                    [(part, ranks[min(at)], ranks[max(at) + 1]) for part, at in places.items()]
                    for places in ({p[side]: [i for i, (_, q) in enumerate(steps) if q[side] == p[side]] for _, p in steps} for side in (0, -1))
                )
        return self.edges[piece]

    def fits(self, before: int, piece: int) -> bool:
        """Whether merging the characters of both pieces gives these two again."""
        left, right = self.edges_of(before), self.edges_of(piece)
        if left is None or right is None:
            *_, (_, parts) = self.merge(self.pieces[before] + self.pieces[piece])
            return parts == [self.pieces[before], self.pieces[piece]]
        for a, a_from, a_until in left[1]:
            for b, b_from, b_until in right[0]:
                if max(a_from, b_from) < min(a_until, b_until):
                    joined = self.ranks.get(a + b, math.inf)
                    if joined < a_until and joined <= b_until:  # of equal merges, the leftmost comes first
                        return False
        return True


def neighbours(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places of character pairs in a table of ``1 << PAIR_BITS``; a few pairs share one."""
    return ((a * np.uint32(0x9E3779B1) + b) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - PAIR_BITS)


class PrefixEncoder(dict):
    """Piece ids of stretches of text, as int32 bytes."""

    def __init__(self, vocabulary: PieceVocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.older: dict[str, bytes] = {}  # stretches remembered before the latest ones; those that come up again move back
        self.joined = np.zeros(1 << PAIR_BITS, bool)  # characters that stand next to each other in a piece
        self.fitting: dict[int, bool] = {}  # by the number of a pair
        self.lengths = {i: len(piece) for piece, i in vocabulary.ids.items()}
        self.endings = ahocorasick.Automaton()
        for piece, i in vocabulary.ids.items():
            self.endings.add_word(piece, (i, len(piece)))
            characters = np.frombuffer(piece.encode("utf-32-le"), np.uint32)
            self.joined[neighbours(characters[:-1], characters[1:])] = True
        self.endings.make_automaton()

    def fits(self, pair: int) -> bool:
        """Whether a piece can follow another, or start a stretch: pairs are numbered ``(before + 1) << 32 | piece``, with -1 for the start."""
        before, piece = (pair >> 32) - 1, pair & 0xFFFFFFFF
        if before < 0:
            *_, (_, parts) = self.vocabulary.merge(self.vocabulary.pieces[piece])
            found = len(parts) == 1
        else:
            found = self.vocabulary.fits(before, piece)
        if len(self.fitting) > MAX_CACHED_PAIRS:
            self.fitting.clear()
        self.fitting[pair] = found
        return found

    def last_pieces(self, stretch: str) -> list[int]:
        """Last piece of every prefix of ``stretch``; -1 for the empty one and after a character without a piece."""
        table = [-1] * (len(stretch) + 1)
        known = self.fitting.get
        for end, (piece, length) in self.endings.iter(stretch):
            if table[end + 1] < 0:
                pair = table[end + 1 - length] + 1 << 32 | piece
                fits = known(pair)
                if fits or fits is None and self.fits(pair):
                    table[end + 1] = piece
        return table

    def __missing__(self, stretch: str) -> bytes:
        value = self.older.get(stretch)
        if value is None:
            value = self.pieces_of(stretch)
        if len(stretch) <= MAX_CACHED_LENGTH:
            if len(self) >= MAX_CACHED // 2:
                self.older = dict(self)
                self.clear()
            self[stretch] = value
        return value

    def pieces_of(self, stretch: str) -> bytes:
        table, lengths, at, found = self.last_pieces(stretch), self.lengths, len(stretch), []
        while at:
            piece = table[at]
            if piece >= 0:
                found.append(piece)
                at -= lengths[piece]
            else:
                at -= 1
                found += [self.vocabulary.bytes[b] for b in reversed(stretch[at].encode())]
        found.reverse()
        return array("i", found).tobytes()

    def encode(self, normalized: str) -> np.ndarray:
        """Piece ids of a text in which spaces are written as in pieces.

        The text is cut wherever no piece holds the characters on both sides next to each other, since no merge crosses such a place.
        """
        characters = np.frombuffer(normalized.encode("utf-32-le"), np.uint32)
        cuts = (np.flatnonzero(~self.joined[neighbours(characters[:-1], characters[1:])]) + 1).tolist()
        return np.frombuffer(b"".join([self[normalized[a:b]] for a, b in zip([0, *cuts], [*cuts, len(normalized)], strict=True)]), np.int32)


def read_model(path: str) -> bytes:
    """A SentencePiece model file; it must be a BPE model that falls back to bytes, without user-defined symbols."""
    with open(path, "rb") as file:
        return file.read()


def library_of(shared: Broadcast) -> SentencePieceProcessor:
    """The library's processor for a broadcast ``{"model": bytes}``.

    A broadcast value stays in a worker process from task to task, so what is built from it is kept there too.
    """
    held = shared.value
    if "library" not in held:
        held["library"] = SentencePieceProcessor(model_proto=held["model"])
    return held["library"]


def encoder_of(shared: Broadcast) -> PrefixEncoder:
    """The encoder for a broadcast model, with all that it remembers from earlier tasks of this process."""
    held = shared.value
    if "encoder" not in held:
        held["encoder"] = PrefixEncoder(PieceVocabulary(library_of(shared)))
    return held["encoder"]


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the piece ids of every whole text, without begin or end ids.

    Null texts count as empty and give an empty list.  An existing column named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"model": model})

    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library, encoder = library_of(shared), encoder_of(shared)
        for batch in texts:
            ids = [encoder.encode(library.normalize(v)) if v else np.zeros(0, np.int32) for v in (x.as_py() for x in batch)]
            bounds = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            yield pa.ListArray.from_arrays(bounds, pa.array(np.concatenate([np.zeros(0, np.int32), *ids]), pa.int32()))

    return docs.withColumn(into, F.arrow_udf(encode, "array<int>")(F.col(text)))


def decode_pieces(rows: DataFrame, model: bytes, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text that a list of piece ids stands for; unknown ids raise an error, a null list gives null."""
    shared = rows.sparkSession.sparkContext.broadcast({"model": model})

    def decode(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = library_of(shared)
        for batch in lists:
            found = (v.values for v in batch)  # one text at a time, as a list of numbers takes much memory
            yield pa.array([None if v is None else library.decode(v.to_numpy(zero_copy_only=False).tolist()) for v in found], pa.string())

    return rows.withColumn(into, F.arrow_udf(decode, "string")(F.col(ids)))


def piece_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document in SentencePiece pieces, decode the ids again, and return digests of both.

    One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``.  The model is read from
    ``tokenizer_dir``, by default the folder in the environment variable TOKENIZER_DIR.
    """
    model = read_model(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE))
    pieces = encode_pieces(documents(spark, folder).select("doc_id", "text"), model).select("doc_id", "ids")
    return decode_pieces(pieces, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
