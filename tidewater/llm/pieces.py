"""SentencePiece encoding and decoding with a batched Viterbi search.

The pieces of a BPE model are scored by merge order: what training merged
first is merged first again. The piece that ends a word's encoding at a given
position is the one that may follow the encoding of what lies before it, that is,
the one for which merging both pieces anew gives the same two. So each word is
solved from left to right like a Viterbi path whose steps are allowed or not,
and the result is the one that merging step by step gives.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import cached_property
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from tidewater.llm.tables import documents

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# What a worker process keeps between texts, and the text it encodes at once: some ten megabytes each.
UNITS_REMEMBERED = 1 << 16
PAIR_BITS = 20
BYTES_AT_ONCE = 1 << 20
LONG_UNIT = 64
SIEVE_BITS = 20
_BASE = 0x100000001B3
_ALL = (1 << 64) - 1
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class PieceModel:
    """Pieces and scores of a model, as plain data that travels with a task.

    Encoding solves all new units of one length together: their characters form
    a matrix, substring hashes are looked up among the sorted keys of the
    pieces, and the best allowed step into each position is kept as a
    back-pointer.
    """

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: list[int], plain: list[bool]):
        self.pieces, self.scores, self.byte_ids, self.plain = pieces, scores, byte_ids, plain

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a SentencePiece BPE model with byte fallback."""
        m = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(m.vocab_size())
        special = [m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i) for i in ids]
        return cls([m.id_to_piece(i) for i in ids], [m.get_score(i) for i in ids],
                   [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)], [not s for s in special])

    def __reduce__(self) -> tuple:
        state = self.pieces, self.scores, self.byte_ids, self.plain
        return _in_this_process, (crc32(repr(state).encode()), *state)

    @cached_property
    def ids(self) -> dict[str, int]:
        return {p: i for i, p in enumerate(self.pieces) if self.plain[i]}

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.ids))

    @cached_property
    def neighbours(self) -> set[str]:
        """Every two characters that stand side by side in a piece."""
        return {p[i:i + 2] for p in self.ids for i in range(len(p) - 1)}

    @cached_property
    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes of all pieces, and the piece of each."""
        hashes = []
        for piece in self.ids:
            h = 0
            for c in piece:
                h = (h * _BASE + ord(c) + 1) & _ALL
            hashes.append(h)
        keys = np.array(hashes, np.uint64)
        order = np.argsort(keys)
        if len(np.unique(keys)) < len(keys):
            raise ValueError("two pieces share a hash")
        return keys[order], np.array(list(self.ids.values()), np.int64)[order]

    @cached_property
    def sieve(self) -> np.ndarray:
        """True where the leading bits of a hash occur among the keys: most substrings end here."""
        table = np.zeros(1 << SIEVE_BITS, bool)
        table[self.keys[0] * _SPREAD >> np.uint64(64 - SIEVE_BITS)] = True
        return table

    @cached_property
    def known(self) -> dict[str, bytes]:
        return {}

    @cached_property
    def rank(self) -> dict[str, float]:
        return {p: self.scores[i] for p, i in self.ids.items()}

    @cached_property
    def halves(self) -> tuple[np.ndarray, np.ndarray]:
        """The two pieces that merging joins last to give each piece; a single character is its own halves."""
        left = np.arange(len(self.pieces))
        right = left.copy()
        rank, none = self.rank.get, -np.inf
        for piece, i in self.ids.items():
            parts = list(piece)
            while len(parts) > 2:
                values = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
                k = values.index(max(values))
                parts[k:k + 2] = [parts[k] + parts[k + 1]]
            if len(parts) == 2:
                left[i], right[i] = self.ids[parts[0]], self.ids[parts[1]]
        return left, right

    @cached_property
    def traits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each piece: its hash, what a hash is multiplied by to append it, and the score of its last merge."""
        hashes = np.zeros(len(self.pieces), np.uint64)
        hashes[self.keys[1]] = self.keys[0]
        powers = np.array([pow(_BASE, len(p), 1 << 64) for p in self.pieces], np.uint64)
        return hashes, powers, np.where(self.halves[0] == np.arange(len(self.pieces)), np.inf, self.values)

    @cached_property
    def values(self) -> np.ndarray:
        return np.array(self.scores)

    @cached_property
    def judged(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of pieces judged before, each in the slot of its hash, and the verdicts."""
        return np.full(1 << PAIR_BITS, -1, np.int64), np.zeros(1 << PAIR_BITS, bool)

    def _stay_apart(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether merging the joint text of two pieces gives these two again.

        Undoes the merges on both sides of the border, latest first. At each
        step, the pieces that touch there would have been joined if their joint
        piece scores higher than the merges that took them up; of equal scores,
        the merge further left comes first.
        """
        (left, right), (hashes, powers, merged), (keys, ids) = self.halves, self.traits, self.keys
        apart, at = np.ones(len(x), bool), np.arange(len(x))
        taken_x, taken_y = np.full(len(x), -np.inf), np.full(len(x), -np.inf)
        while len(at):
            joint = hashes[x] * powers[y] + hashes[y]
            value = np.full(len(at), -np.inf)
            maybe = np.flatnonzero(self.sieve[joint * _SPREAD >> np.uint64(64 - SIEVE_BITS)])
            slot = np.minimum(np.searchsorted(keys, joint[maybe]), len(keys) - 1)
            hit = keys[slot] == joint[maybe]
            value[maybe[hit]] = self.values[ids[slot[hit]]]
            crossed = (value > taken_x) & (value >= taken_y)
            apart[at[crossed]] = False
            of_x, of_y = merged[x], merged[y]
            undo_x = of_x < of_y
            more = ~crossed & (np.minimum(of_x, of_y) < np.inf)
            taken_x, taken_y = np.where(undo_x, of_x, taken_x)[more], np.where(undo_x, taken_y, of_y)[more]
            x, y, at = np.where(undo_x, right[x], x)[more], np.where(undo_x, y, left[y])[more], at[more]
        return apart

    def _may_follow(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether a piece may stand after another one; any may follow an unknown character."""
        size = len(self.pieces)
        pairs, (judged, verdicts) = before * size + piece, self.judged
        slots = (pairs.astype(np.uint64) * _SPREAD >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        fits = verdicts[slots] | (before == size)
        ask = np.flatnonzero((judged[slots] != pairs) & (before < size))
        fits[ask] = self._stay_apart(before[ask], piece[ask])
        # Of pairs that share a slot, one stays, with its own verdict.
        judged[slots[ask]] = pairs[ask]
        own = ask[judged[slots[ask]] == pairs[ask]]
        verdicts[slots[own]] = fits[own]
        return fits

    def _matches(self, chars: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For every end position: the units that a piece ends in there, its length and the piece."""
        count, length = chars.shape
        prefix = np.zeros((count, length + 1), np.uint64)
        for k in range(length):
            prefix[:, k + 1] = prefix[:, k] * np.uint64(_BASE) + chars[:, k] + np.uint64(1)
        keys, ids = self.keys
        found = []
        for size in range(1, min(self.longest, length) + 1):
            hashes = prefix[:, size:] - prefix[:, :-size] * np.uint64(pow(_BASE, size, 1 << 64))
            unit, begin = np.nonzero(self.sieve[hashes * _SPREAD >> np.uint64(64 - SIEVE_BITS)])
            hashes = hashes[unit, begin]
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            hit = keys[at] == hashes
            found.append((begin[hit] + size, unit[hit], np.full(hit.sum(), size), ids[at[hit]]))
        end, *rest = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(end, kind="stable")
        cuts = np.searchsorted(end[order], np.arange(1, length + 2))
        return [tuple(x[order[a:b]] for x in rest) for a, b in zip(cuts, cuts[1:])]

    def _solve(self, units: list[str]) -> list[bytes]:
        """Piece ids of units of one length, as 32-bit integers."""
        length, size = len(units[0]), len(self.pieces)
        chars = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32).reshape(-1, length)
        # last: piece that ends at a position; size stands for none or an unknown character.
        last = np.full((len(units), length + 1), size, np.int64)
        total, step = np.zeros((len(units), length + 1)), np.ones((len(units), length + 1), np.int64)
        for end, (unit, span, piece) in enumerate(self._matches(chars), 1):
            fits = self._may_follow(last[unit, end - span], piece)
            unit, span, piece = unit[fits], span[fits], piece[fits]
            value = total[unit, end - span] + self.values[piece]
            # Written in rising order of value, so that the greatest stays.
            order = np.argsort(value)
            unit = unit[order]
            total[:, end] = total[:, end - 1]
            total[unit, end], step[unit, end], last[unit, end] = value[order], span[order], piece[order]
        # All units walk back together; a row's ids fill up from the right.
        ids, start = np.zeros((len(units), length), np.int32), np.full(len(units), length)
        row, at = np.arange(len(units)), np.full(len(units), length)
        while len(row):
            start[row] -= 1
            ids[row, start[row]] = last[row, at]
            at = at - step[row, at]
            row, at = row[at > 0], at[at > 0]
        unknown = (ids == size).any(axis=1)
        found = [line[4 * k:] for line, k in zip(map(bytes, ids), start.tolist())]
        for k in np.flatnonzero(unknown).tolist():
            found[k] = self._with_bytes(units[k], ids[k, start[k]:].tolist())
        return found

    def _with_bytes(self, unit: str, ids: list[int]) -> bytes:
        """Ids of a unit in which the UTF-8 bytes of unknown characters stand for them."""
        out, at = array("i"), 0
        for i in ids:
            known = i < len(self.pieces)
            out.extend([i] if known else [self.byte_ids[b] for b in unit[at].encode()])
            at += len(self.pieces[i]) if known else 1
        return out.tobytes()

    @cached_property
    def unit(self) -> re.Pattern:
        """Stretches that no piece crosses: spaces, then characters that occur together in pieces, or a single other one.

        No piece has a space after another character.
        """
        group = {c: c for pair in self.neighbours for c in pair if SPACE not in pair}

        def head(c: str) -> str:
            while group[c] != c:
                group[c] = c = group[group[c]]
            return c

        for a, b in (pair for pair in self.neighbours if SPACE not in pair):
            group[head(a)] = head(b)
        members: dict[str, list[str]] = {}
        for c in sorted(group):
            members.setdefault(head(c), []).append(re.escape(c))
        runs = "|".join(f"[{''.join(m)}]+" for m in sorted(members.values(), key=len, reverse=True))
        return re.compile(f"{SPACE}*(?:{runs}|[^{SPACE}])|{SPACE}+")

    def _units(self, text: str) -> list[str]:
        """Stretches of a text that no piece crosses."""
        units = self.unit.findall(SPACE + text.replace(" ", SPACE)) if text else []
        if len(text) > LONG_UNIT and max(map(len, units)) > LONG_UNIT:
            units = list(chain.from_iterable(self._cut(u) if len(u) > LONG_UNIT else [u] for u in units))
        return units

    def _cut(self, unit: str) -> list[str]:
        cuts = [0, *(k for k in range(1, len(unit)) if unit[k - 1:k + 1] not in self.neighbours), len(unit)]
        return [unit[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        if len(self.known) > UNITS_REMEMBERED:
            self.known.clear()
        split = [self._units(t) for t in texts]
        new: dict[int, list[str]] = {}
        for unit in set(chain.from_iterable(split)).difference(self.known):
            new.setdefault(len(unit), []).append(unit)
        for units in new.values():
            for at in range(0, len(units), 4096):
                some = units[at:at + 4096]
                self.known.update(zip(some, self._solve(some)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, u)), np.int32) for u in split]

    @cached_property
    def surface(self) -> list[bytes]:
        """Bytes that each piece stands for."""
        out = [p.replace(SPACE, " ").encode() if ok else b"" for p, ok in zip(self.pieces, self.plain)]
        for value, i in enumerate(self.byte_ids):
            out[i] = bytes([value])
        return out

    def decode(self, ids: list[int]) -> str:
        """Text of piece ids, without the space that encoding puts first."""
        return b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


_models: dict[int, PieceModel] = {}


def _in_this_process(digest: int, *state: list) -> PieceModel:
    """The process's own copy of a model, which keeps what earlier tasks have solved."""
    model = _models.get(digest)
    if model is None or (model.pieces, model.scores) != state[:2]:
        _models.clear()
        model = _models[digest] = PieceModel(*state)
    return model


def _in_parts(texts: pa.Array):
    """Slices of about a megabyte, so that the units of a batch needn't all be held at once."""
    at, held = 0, 0
    for k, text in enumerate(texts):
        held += len(text.as_buffer())
        if held > BYTES_AT_ONCE:
            yield texts.slice(at, k + 1 - at).to_pylist()
            at, held = k + 1, 0
    yield texts.slice(at).to_pylist()


def encode(text: Column, model: PieceModel) -> Column:
    """Piece ids of each text, and whether decoding them gives the text back: ``struct<ids, exact>``.

    Both come from one function, so that a text is encoded once. Null counts as empty and has no ids.
    """

    @arrow_udf(StructType([StructField("ids", ArrayType(IntegerType())), StructField("exact", BooleanType())]))
    def checked(texts: pa.Array) -> pa.Array:
        found, exact = [], []
        for part in _in_parts(texts):
            ids = model.encode(part)
            found += ids
            exact += [model.decode(i.tolist()) == t for i, t in zip(ids, part)]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *found]))
        return pa.StructArray.from_arrays([lists, pa.array(exact, pa.bool_())], ["ids", "exact"])

    return checked(F.coalesce(text, F.lit("")))


def default_model(path: str | None = None) -> PieceModel:
    """The model at ``path``, or the one in the folder that TOKENIZER_DIR names."""
    return PieceModel.load(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def encoded(docs: DataFrame, id_col: str, text_col: str, model: PieceModel) -> DataFrame:
    """Every text as piece ids: ``id_col, ids, n_ids, exact``, one row per input row.

    ``exact`` says whether decoding gives the text back. Only texts that hold
    the model's own space mark (U+2581) do not come back whole: it turns into a
    space. Null and empty texts have no ids; an empty table gives an empty
    result.
    """
    out = docs.select(F.col(id_col), encode(F.col(text_col), model).alias("found"))
    return out.select(id_col, "found.ids", F.size("found.ids").alias("n_ids"), "found.exact")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every whole document, each checked by decoding."""
    return encoded(documents(spark, data_dir), "doc_id", "text", default_model())
