"""SentencePiece byte-pair encoding and decoding with a table of prefix ends.

For every prefix of a text, its encoding ends in exactly one token. A token can be
that last one if it matches the prefix's end and may stand after the last token of
the prefix before it, that is, if encoding the two tokens' joined text gives the
two tokens again. One automaton pass finds all matching tokens, the table is filled
from left to right, and the ids are read backwards from its last entry. The cost
grows with the text's length, without repeated merging.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from ordermart.llm.chunkcache import ChunkCache
from ordermart.llm.tables import map_texts, read_table

SPACE = "▁"
MAX_PAIRS = 1_000_000
_CHUNKS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def packed(number: int) -> bytes:
    """An id as a little-endian unsigned 32-bit number."""
    return number.to_bytes(4, "little")


class PieceTable:
    """Encoder and decoder of one SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        normal, trainer = proto.normalizer_spec, proto.trainer_spec
        if trainer.model_type != 2 or not trainer.byte_fallback or normal.precompiled_charsmap or normal.remove_extra_whitespaces:
            raise ValueError("only BPE models with byte fallback and unchanged text are supported")
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self._begin, self._end = packed(trainer.bos_id), packed(trainer.eos_id)
        self._prefix = SPACE if normal.add_dummy_prefix else ""
        self._scores: dict[str, float] = {}
        self._packed: dict[str, bytes] = {}
        self._surface: dict[str, bytes] = {}
        self._bytes = [b""] * 256
        automaton = ahocorasick.Automaton()
        for number, piece in enumerate(proto.pieces):
            if piece.type == kinds.BYTE:
                self._bytes[int(piece.piece[1:-1], 16)] = packed(number)
            elif piece.type == kinds.NORMAL:
                if SPACE in piece.piece.lstrip(SPACE):
                    raise ValueError("pieces that span words are not supported")
                self._packed[piece.piece], self._scores[piece.piece] = packed(number), piece.score
                self._surface[piece.piece] = piece.piece.replace(SPACE, " ").encode()
                automaton.add_word(piece.piece, (piece.piece, len(piece.piece)))
        automaton.make_automaton()
        self._automaton = automaton
        self._pairs: dict[tuple[str, str], bool] = {}
        self._chunks = ChunkCache(lambda chunks: [self._chunk(chunk) for chunk in chunks])

    def _merged(self, text: str) -> list[str]:
        """The encoding by its definition: join the best-scored pair, leftmost first, until none is left."""
        parts = list(text)
        while True:
            best, place = None, -1
            for i in range(len(parts) - 1):
                score = self._scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, place = score, i
            if best is None:
                return parts
            parts[place : place + 2] = [parts[place] + parts[place + 1]]

    def _fits(self, left: str, right: str) -> bool:
        """Whether ``right`` may stand directly after ``left`` in an encoding."""
        pair = (left, right)
        fits = self._pairs.get(pair)
        if fits is None:
            if len(self._pairs) >= MAX_PAIRS:
                self._pairs.clear()
            fits = self._pairs[pair] = self._merged(left + right) == [left, right]
        return fits

    def _chunk(self, text: str) -> tuple[bytes, bytes]:
        """Packed ids of a chunk, and the UTF-8 bytes that decoding them gives."""
        last: list[str | None] = [None] * len(text)  # of the prefix that ends with this character
        pairs = self._pairs
        for end, (piece, size) in self._automaton.iter(text):
            if last[end] is not None:
                continue
            start = end - size
            if start >= 0:
                before = last[start] or text[start]  # a character without a piece stands alone
                fits = pairs.get((before, piece))
                if not (self._fits(before, piece) if fits is None else fits):
                    continue
            last[end] = piece
        pieces: list[str] = []
        place = len(text) - 1
        while place >= 0:
            pieces.append(last[place] or text[place])
            place -= len(pieces[-1])
        pieces.reverse()
        try:
            return b"".join([self._packed[piece] for piece in pieces]), b"".join([self._surface[piece] for piece in pieces])
        except KeyError:
            found = [self._spelled(piece) for piece in pieces]
            return b"".join([ids for ids, _ in found]), b"".join([surface for _, surface in found])

    def _spelled(self, piece: str) -> tuple[bytes, bytes]:
        """Packed ids and decoded bytes of a piece, or of a character spelled in byte tokens."""
        if piece in self._packed:
            return self._packed[piece], self._surface[piece]
        spelled = piece.encode("utf-8", "surrogatepass")
        return b"".join([self._bytes[value] for value in spelled]), spelled

    def encode(self, text: str) -> tuple[bytes, str]:
        """All ids of a text with begin and end, as little-endian 32-bit numbers, and their decoded text."""
        if not text:
            return self._begin + self._end, ""
        chunks = self._chunks.values(_CHUNKS.findall(self._prefix + text.replace(" ", SPACE)))
        decoded = b"".join([surface for _, surface in chunks])[len(self._prefix) :]
        return b"".join([self._begin, *[ids for ids, _ in chunks], self._end]), decoded.decode("utf-8", "replace")


_TABLES: dict[bytes, PieceTable] = {}


def piece_table(model: bytes) -> PieceTable:
    """The table of a model, built once in each Python process."""
    key = hashlib.sha256(model).digest()
    if key not in _TABLES:
        _TABLES[key] = PieceTable(model)
    return _TABLES[key]


def encode_texts(df: DataFrame, column: str, model_path: str) -> DataFrame:
    """``df`` with ``column`` replaced by ``ids`` and the text ``decoded`` from them.

    ``ids`` holds begin, text and end ids as little-endian unsigned 32-bit numbers. A
    missing text counts as empty; every row of the input gives one row.
    """
    model = _model_bytes(model_path)

    def encode(texts: list[str]) -> Iterator[tuple[bytes, str]]:
        return map(piece_table(model).encode, texts)

    return map_texts(df, column, encode, "ids binary, decoded string")


def token_digests(df: DataFrame, column: str, model_path: str) -> DataFrame:
    """Like `encode_texts`, with the number of ids and the SHA-256 digests of ids and decoded text."""
    model = _model_bytes(model_path)

    def digests(texts: list[str]) -> Iterator[tuple[int, str, str]]:
        for ids, decoded in map(piece_table(model).encode, texts):
            yield len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode("utf-8", "surrogatepass")).hexdigest()

    return map_texts(df, column, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def _model_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document of ``folder``, with the model in ``$TOKENIZER_DIR``."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_digests(documents, "text", os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
