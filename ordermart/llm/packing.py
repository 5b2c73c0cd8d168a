"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full-length pieces after a shorter first
one; everything else stays whole. Full pieces are sequences of their own. The others
are dealt into groups of bounded size, placed best fit first, and improved by local
search: pieces move or change places between sequences with room left, so that the sum
of squared fills rises until sequences run empty.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.tables import map_texts, read_table, stored

SEQUENCE_TOKENS = 1024
END_ID = 2
#: Pieces packed together in one task, about.
GROUP_PIECES = 50_000

#: How texts are split before merging: contractions, then words, numbers and signs with the space before them.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write printable Latin-1 bytes as themselves and the others, in order, from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + place): byte for place, byte in enumerate(others)}


class TextTokens:
    """Token ids of whole texts by a byte-level BPE tokenizer; strings of its added tokens get the ids of those.

    ``definition`` is the tokenizer's JSON file. Its merges must stand in the order of
    the ids they give, as in vocabularies where a token's id is its merge rank.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        added = {token["content"]: token["id"] for token in parts["added_tokens"]}
        if any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in parts["added_tokens"]):
            raise ValueError("only added tokens that match their exact text anywhere are supported")
        if any(one != other and other.startswith(one) for one in added for other in added):
            raise ValueError("added tokens that begin with another one are not supported")
        merges = [merge if isinstance(merge, str) else " ".join(merge) for merge in parts["model"]["merges"]]
        merged = [parts["model"]["vocab"][merge.replace(" ", "")] for merge in merges]
        if merged != sorted(merged) or parts["normalizer"] or parts["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("only plain byte-level BPE tokenizers with ids in merge order are supported")
        byte = _byte_of_character()
        ranks = {bytes(map(byte.__getitem__, token)): number for token, number in parts["model"]["vocab"].items() if token not in added}
        self._encoding = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)

    def packed_ids(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        return array("I", self._encoding.encode(text, allowed_special="all")).tobytes()


_TOKENIZERS: dict[int, TextTokens] = {}


def text_tokens(definition: str) -> TextTokens:
    """The tokenizer of a definition, built once in each Python process."""
    key = hash(definition)
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = TextTokens(definition)
    return _TOKENIZERS[key]


def cut_points(tokens: int, limit: int = SEQUENCE_TOKENS) -> list[int]:
    """Where the pieces of a document begin: all but the first have ``limit`` tokens."""
    return [0, *range(tokens % limit or limit, tokens, limit)]


def token_pieces(df: DataFrame, key: str, column: str, definition: str) -> DataFrame:
    """Pieces of every text, ended by `END_ID`: key, piece, start, length and ``ids``, see `TextTokens.packed_ids`.

    A missing text counts as empty and gives one piece with the end id alone.
    """

    def pieces(texts: list[str]) -> Iterator[tuple[list[dict]]]:
        tokens = text_tokens(definition)
        for text in texts:
            ids = tokens.packed_ids(text) + END_ID.to_bytes(4, "little")
            cuts = [*cut_points(len(ids) // 4), len(ids) // 4]
            yield ([
                {"piece": place, "start": start, "length": end - start, "ids": ids[4 * start : 4 * end]}
                for place, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
            ],)

    fields = "pieces array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
    return map_texts(df.select(key, column), column, pieces, fields).select(key, F.inline("pieces"))


def _best_fit(sizes: np.ndarray, limit: int) -> list[list[int]]:
    """Pieces, largest first, each into the fullest sequence that still takes it."""
    open_by_room: list[list[int]] = [[] for _ in range(limit + 1)]
    rooms = np.zeros(limit + 1, dtype=np.int64)
    sequences: list[list[int]] = []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fit = int(rooms[size:].argmax()) + size
        if rooms[fit]:
            place, room = open_by_room[fit].pop(), fit
            rooms[fit] -= 1
            sequences[place].append(item)
        else:
            place, room = len(sequences), limit
            sequences.append([item])
        open_by_room[room - size].append(place)
        rooms[room - size] += 1
    return sequences


class UnderfullSequences:
    """Sequences with room left, whose pieces are found by size and change places until sequences are full or empty.

    The fullest sequence is filled up from emptier ones: by moving a piece to it, or by changing one for one, one
    for two or two for one. Each change moves tokens to the fuller side and so raises the sum of squared fills.
    """

    def __init__(self, sequences: list[list[int]], sizes: Sequence[int], limit: int):
        self.sizes, self.limit = sizes, limit
        self.sequences = {place: sequence for place, sequence in enumerate(sequences)}
        self.fills = np.array([sum(sizes[item] for item in sequence) for sequence in sequences], dtype=np.int64)
        self.holders: list[dict[int, int]] = [{} for _ in range(limit + 1)]  # by size: pieces and their sequences
        self.known = np.zeros(limit + 1, dtype=np.int64)
        for place, sequence in self.sequences.items():
            for item in sequence:
                self._offer(item, place)

    def _offer(self, item: int, place: int) -> None:
        self.holders[self.sizes[item]][item] = place
        self.known[self.sizes[item]] += 1

    def _withdraw(self, item: int) -> None:
        del self.holders[self.sizes[item]][item]
        self.known[self.sizes[item]] -= 1

    def _largest(self, above: int, most: int) -> int:
        """The largest size offered that is over ``above`` and at most ``most``; 0 if there is none."""
        found = np.flatnonzero(self.known[above + 1 : min(most, self.limit) + 1])
        return above + 1 + int(found[-1]) if len(found) else 0

    def _change(self, own: list[int], room: int) -> tuple[tuple[int, ...], tuple[int, ...]] | None:
        """Pieces to give and sizes to take that fill ``room`` best."""
        best, chosen = 0, None
        groups = [(), *[(item,) for item in own], *combinations(own, 2)]
        for given in groups:
            size = sum(self.sizes[item] for item in given)
            taken = self._largest(size, size + room)
            if taken - size > best:
                best, chosen = taken - size, (given, (taken,))
                if best == room:
                    return chosen
        for item in own:
            whole, size = self.sizes[item] + room, self.sizes[item]
            if whole > self.limit:
                continue
            pairs = np.flatnonzero((self.known[: whole + 1] > 0) & (self.known[: whole + 1][::-1] > 0))
            pairs = pairs[(pairs >= size) & (2 * pairs > whole)]
            if len(pairs):
                return (item,), (int(pairs[-1]), whole - int(pairs[-1]))
        return chosen

    def _fill(self, target: int) -> None:
        own = self.sequences.pop(target)
        for item in own:
            self._withdraw(item)
        while self.fills[target] < self.limit:
            change = self._change(own, self.limit - int(self.fills[target]))
            if change is None:
                break
            given, taken = change
            for number, size in enumerate(taken):
                item, giver = min(self.holders[size].items(), key=lambda held: (self.fills[held[1]], held))
                self._withdraw(item)
                self.sequences[giver].remove(item)
                own.append(item)
                self.fills[giver] -= size
                self.fills[target] += size
                for back in given if number == 0 else ():
                    own.remove(back)
                    self.sequences[giver].append(back)
                    self._offer(back, giver)
                    self.fills[giver] += self.sizes[back]
                    self.fills[target] -= self.sizes[back]
        self.done.append(own)

    def filled(self) -> list[list[int]]:
        """All pieces in as few sequences as the search finds."""
        self.done: list[list[int]] = []
        waiting = self.fills.copy()
        while self.sequences:
            waiting[:] = np.where(waiting >= 0, self.fills, -1)
            target = int(waiting.argmax())
            waiting[target] = -1
            if self.fills[target]:
                self._fill(target)
            else:
                del self.sequences[target]
        return self.done


def pack(sizes: np.ndarray, limit: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Sequences of item places whose sizes sum to ``limit`` at most, as few as best fit and local search find."""
    plain = sizes.tolist()
    sequences = _best_fit(sizes, limit)
    if len(sequences) <= -(-sum(plain) // limit):
        return sequences
    full = [sequence for sequence in sequences if sum(plain[item] for item in sequence) == limit]
    others = [sequence for sequence in sequences if sum(plain[item] for item in sequence) < limit]
    improved = full + UnderfullSequences(others, plain, limit).filled()
    return min(sequences, improved, key=len)


def pack_pieces(pieces: DataFrame, key: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each goes to and its ``offset`` there; no row is lost or changed.

    Pieces of different groups never share a sequence, so each group may leave one
    sequence partly filled. Only lengths are sent to the tasks that pack; the places found
    are then joined to the stored pieces.
    """
    columns = pieces.columns
    pieces = stored(pieces.withColumn("piece_id", F.monotonically_increasing_id()))
    groups = pieces.where(F.col("length") < limit).count() // GROUP_PIECES + 1

    def place(group: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(key, "ascending"), ("piece", "ascending"), ("piece_id", "ascending")])
        sizes = rows["length"].to_numpy()
        number, offset = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
        for at, sequence in enumerate(pack(sizes, limit)):
            number[sequence] = at * groups + group[0].as_py()
            offset[sequence] = np.cumsum([0, *sizes[sequence[:-1]]])
        return pa.table({"piece_id": rows["piece_id"], "sequence_id": number, "offset": offset})

    short = pieces.where(F.col("length") < limit)
    dealt = short.select(key, "piece", "length", "piece_id", F.pmod(F.xxhash64(key, "piece"), F.lit(groups)).alias("packing_group"))
    places = dealt.groupBy("packing_group").applyInArrow(place, "piece_id long, sequence_id long, offset long")
    whole = pieces.where(F.col("length") >= limit).withColumns({"sequence_id": -1 - F.col("piece_id"), "offset": F.lit(0).cast("long")})
    return short.join(places, "piece_id").unionByName(whole).select(*columns, "sequence_id", "offset")


def pack_documents(documents: DataFrame, definition_path: str) -> DataFrame:
    """Sequences for all ``documents`` (doc_id, text): one row for each piece, see `token_pieces` and `pack_pieces`.

    The ``ids`` of a sequence's pieces, in order of ``offset``, are its tokens.
    """
    with open(definition_path, encoding="utf-8") as file:
        definition = file.read()
    return pack_pieces(token_pieces(documents, "doc_id", "text", definition), "doc_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` packed, with the byte-level tokenizer in ``$TOKENIZER_DIR``; a CRC-32 stands for the ids."""
    packed = pack_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
