"""Token ids of whole texts by a SentencePiece merge-type (BPE) model, and back to text.

A sequence of pieces is the model's own encoding exactly when each two neighbours are the encoding
of their joined text. So the encoder takes the longest piece at each position (found by one
Aho-Corasick pass), keeps it if it fits the piece before it, else tries the next shorter one, and
steps back when none is left. Positions found to lead nowhere are marked and never tried again,
so the work stays linear in the text. Two pieces fit if merging their joined text again, best
score first and leftmost among equals, gives back the same two. To find out, the last merges of both
are undone one by one, latest first: at no time may the parts at the border have merged instead.

The many short words that a group of texts brings up for the first time take these steps together,
one array operation for all; a long word takes them alone.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "\u2581"
LATIN = "A-Za-z\u00C0-\u024F"
CACHED_WORDS = 300_000  # in each of two generations, so that frequent words stay
CACHED_PAIRS = 250_000
SHORT = 64  # characters of a word that is encoded together with others, and kept
GROUP = 1 << 20  # characters of the texts that are encoded together


class MergeEncoder:
    """Encodes texts with one model. Words seen before are looked up in a bounded cache."""

    def __init__(self, model: bytes):
        self.processor = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = p.get_piece_size()
        own = [i for i in range(size) if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i))]
        self.byte_ids = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(p.is_byte(i) for i in self.byte_ids):
            raise ValueError("the model must encode unknown characters as bytes")
        self.text = {i: p.id_to_piece(i) for i in own}
        self.ids = {t: i for i, t in self.text.items()}
        self.length = {i: len(t) for i, t in self.text.items()} | {-1: 1}
        # When a piece comes to be: merges go by score, characters are there from the start.
        longer = {t: -p.get_score(i) for t, i in self.ids.items() if len(t) > 1}
        turns = {score: k for k, score in enumerate(sorted(set(longer.values())))}
        self.turn = {self.ids[t]: turns[score] for t, score in longer.items()}
        halves = {t: self.last_merge(t) for t in longer}
        for t in [t for t, half in halves.items() if half is None]:  # no text is ever encoded as such a piece
            del self.ids[t]
        self.halves = {self.ids[t]: half for t, half in halves.items() if half}
        self.matches = ahocorasick.Automaton()
        for t, i in self.ids.items():
            self.matches.add_word(t, (1 - len(t), i))
        self.matches.make_automaton()
        cuts = {t: next((self.ids[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in self.ids), -1) for t in self.ids}
        self.shorter = {self.ids[t]: i for t, i in cuts.items()}
        # A word can be encoded alone if no piece reaches over its borders: line breaks, the start of
        # white space and the end of a run of Latin letters before a sign.
        border = re.compile(rf"\n|[^{SPACE}]{SPACE}|[{LATIN}]\W")
        apart = not any(border.search(t) for t in self.ids)
        alone = rf"\n|{SPACE}*[^{SPACE}\n{LATIN}]*[{LATIN}]++(?!\w)|{SPACE}*[^{SPACE}\n]+|{SPACE}+"
        self.words = re.compile(alone if apart else r"[\s\S]+")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.fitting: dict[int, bool] = {}
        self.short = ShortWords(self)

    def last_merge(self, text: str) -> tuple[int, int] | None:
        """The two pieces that a piece's characters merge into last; None if they don't end as the piece."""
        ids, turn, none = self.ids, self.turn, len(self.turn)
        parts = [*text]
        while len(parts) > 2:
            turns = [turn[ids[a + b]] if a + b in ids else none for a, b in zip(parts, parts[1:], strict=False)]
            k = turns.index(best := min(turns))
            if best == none:
                return None
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        left, right = (ids.get(p) for p in parts)
        return None if left is None or right is None else (left, right)

    def stays(self, left: int, right: int) -> bool:
        """Merge the characters of two pieces again: does it end in the same two pieces?"""
        text, ids, turn, halves = self.text, self.ids, self.turn, self.halves
        until = len(turn)
        while True:
            joined = ids.get(text[left] + text[right])
            if joined is not None and turn[joined] < until:
                return False
            a, b = turn.get(left, -1), turn.get(right, -1)
            if a > b:
                left, until = halves[left][1], a
            elif b >= 0:
                right, until = halves[right][0], b + 1
            else:
                return True

    def word(self, text: str) -> list[int]:
        """Ids of one word, by longest matches with steps back."""
        longest = [-1] * len(text)
        for end, (back, i) in self.matches.iter(text):
            longest[end + back] = i
        failed = bytearray(len(text) + 1)
        path: list[tuple[int, int]] = []  # (where the piece begins, its id; -1 for an unknown character)
        fitting, length, shorter = self.fitting, self.length, self.shorter
        at, left = 0, -1
        while at < len(text):
            i = longest[at]
            end = at + length[i]
            while i >= 0:
                if not failed[end]:
                    pair = left << 32 | i
                    fits = left < 0 or fitting.get(pair)
                    if fits is None:
                        if len(fitting) >= CACHED_PAIRS:
                            fitting.clear()
                        fits = fitting[pair] = self.stays(left, i)
                    if fits:
                        break
                i = shorter[i]
                end = at + length[i] if i >= 0 else at
            if end == at or failed[end]:
                failed[at] = 1
                at, _ = path.pop()
                left = path[-1][1] if path else -1
            else:
                path.append((at, i))
                at, left = end, i
        ids: list[int] = []
        for begin, i in path:
            ids += [i] if i >= 0 else [self.byte_ids[b] for b in text[begin].encode()]
        return ids

    def packed(self, texts: Iterable[str], begin: bool, end: bool) -> Iterator[bytes]:
        """Ids as little-endian unsigned 32-bit integers, with begin and end ids if asked for."""
        first = np.uint32(self.processor.bos_id()).tobytes() if begin else b""
        last = np.uint32(self.processor.eos_id()).tobytes() if end else b""
        group: list[list[str]] = []
        size = 0
        for text in texts:
            group.append(self.words.findall(self.processor.normalize(text)) if text else [])
            size += len(text)
            if size >= GROUP:
                yield from (first + ids + last for ids in self.joined(group))
                group, size = [], 0
        yield from (first + ids + last for ids in self.joined(group))

    def joined(self, group: list[list[str]]) -> list[bytes]:
        """The ids of each list of words."""
        known = self.known
        new = set().union(*group) - known.keys()
        known.update((w, self.older[w]) for w in new & self.older.keys())
        new -= known.keys()
        long = [w for w in new if len(w) >= SHORT]
        short = list(new.difference(long))
        known.update(zip(short, self.short.encoded(short), strict=True))
        known.update((w, array("I", self.word(w)).tobytes()) for w in long)
        out = [b"".join(map(known.__getitem__, words)) for words in group]
        for w in long:
            del known[w]
        if len(known) >= CACHED_WORDS:
            self.known, self.older = {}, known
        return out

    def decoded(self, ids: list[bytes]) -> list[str]:
        return self.processor.decode([np.frombuffer(i, dtype="<u4").tolist() for i in ids])


class ShortWords:
    """Encodes many words at once, by the steps of ``MergeEncoder.word``. Id -1 is an unknown character."""

    def __init__(self, own: MergeEncoder):
        size = max(own.text) + 2  # the last place is that of -1

        def table(values: dict[int, int], other: int = -1) -> np.ndarray:
            out = np.full(size, other)
            out[list(values)] = list(values.values())
            return out

        self.length, self.shorter, self.turn = table(own.length, 1), table(own.shorter), table(own.turn)
        self.left, self.right = (table({i: half[k] for i, half in own.halves.items()}) for k in (0, 1))
        self.byte_ids = np.array(own.byte_ids)
        joined = {own.ids[t[:k]] << 32 | own.ids[t[k:]]: own.turn[i] for t, i in own.ids.items() for k in range(1, len(t)) if t[:k] in own.ids and t[k:] in own.ids}
        self.joined, self.joined_turn = self.ranked(joined)
        self.never = len(own.turn)
        # Beginnings of pieces are numbered; each leads to longer ones by its next character.
        begins, steps = {"": 0}, {}
        for t in own.ids:
            for k in range(1, len(t) + 1):
                steps[begins[t[: k - 1]] << 32 | ord(t[k - 1])] = begins.setdefault(t[:k], len(begins))
        self.steps, self.step_to = self.ranked(steps)
        self.piece = np.array([own.ids.get(t, -1) for t in begins])
        self.fitting = np.full(1 << 20, -1)  # pairs met before, twice their number and 1 if they fit

    @staticmethod
    def ranked(values: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        keys = np.array([*sorted(values), 1 << 62])
        return keys, np.array([*(values[k] for k in keys[:-1].tolist()), -1])

    def longest(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The longest piece that begins at each character; ``ends`` has the end of its word."""
        out = np.full(len(codes), -1)
        at = np.flatnonzero(np.arange(len(codes)) < ends)
        begun, depth = np.zeros(len(at), dtype=np.int64), 0
        while len(at):
            step = begun << 32 | codes[at + depth]
            k = np.searchsorted(self.steps, step)
            goes_on = self.steps[k] == step
            at, begun, depth = at[goes_on], self.step_to[k[goes_on]], depth + 1
            piece = self.piece[begun]
            out[at[piece >= 0]] = piece[piece >= 0]
            inside = at + depth < ends[at]
            at, begun = at[inside], begun[inside]
        return out

    def stay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``MergeEncoder.stays`` for each pair."""
        out, at, until = np.zeros(len(left), dtype=bool), np.arange(len(left)), np.full(len(left), self.never)
        while len(at):
            pair = left << 32 | right
            k = np.searchsorted(self.joined, pair)
            a, b = self.turn[left], self.turn[right]
            apart = (self.joined[k] != pair) | (self.joined_turn[k] >= until)
            whole = (a < 0) & (b < 0)
            out[at[apart & whole]] = True
            on = apart & ~whole
            at, left, right, a, b = at[on], left[on], right[on], a[on], b[on]
            later = a > b
            left, right, until = np.where(later, self.right[left], left), np.where(later, right, self.left[right]), np.where(later, a, b + 1)
        return out

    def fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``stay``, looked up for pairs met before."""
        pair = left << 32 | right
        place = (pair.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)
        found = self.fitting[place]
        new = np.flatnonzero(found >> 1 != pair)
        if len(new):
            found[new] = pair[new] << 1 | self.stay(left[new], right[new])
            self.fitting[place[new]] = found[new]
        return (found & 1).astype(bool)

    def encoded(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word."""
        if not words:
            return []
        codes = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), dtype="<u4").astype(np.int64)
        stop = np.cumsum([len(w) + 1 for w in words]) - 1  # each word ends at a place of its own
        first = np.concatenate([[0], stop[:-1] + 1])
        longest = self.longest(codes, np.repeat(stop, stop - first + 1))
        chosen, before, failed = np.full(len(codes), -1), np.full(len(codes), -1), np.zeros(len(codes), dtype=bool)
        at, end_of, left, i = first, stop, np.full(len(words), -1), longest[first]
        while len(at):
            end = at + self.length[i]
            good = ~failed[end]
            pairs = np.flatnonzero(good & (left >= 0) & (i >= 0))
            good[pairs] = self.fit(left[pairs], i[pairs])
            chosen[at[good]], before[end[good]] = i[good], at[good]
            less = self.shorter[i]
            back = ~good & (less < 0)
            failed[at[back]] = True
            anew = good | back
            at = np.where(good, end, np.where(back, before[at], at))
            earlier = before[at]
            left = np.where(anew, np.where(earlier >= 0, chosen[earlier], -1), left)
            i = np.where(anew, longest[at], less)
            on = at < end_of
            at, end_of, left, i = at[on], end_of[on], left[on], i[on]
        used, at = np.zeros(len(codes), dtype=bool), before[stop]
        while len(at):
            used[at] = True
            at = before[at]
            at = at[at >= 0]
        ids, code = chosen[used], codes[used]
        unknown = ids < 0
        n = np.where(unknown, 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000), 1)
        out = np.repeat(ids, n)
        signs = code[unknown].astype("<u4").tobytes().decode("utf-32-le").encode()
        out[np.repeat(unknown, n)] = self.byte_ids[np.frombuffer(signs, dtype=np.uint8)]
        packed = out.astype("<u4").tobytes()
        ends = 4 * np.concatenate([[0], np.cumsum(n)])[np.concatenate([[0], np.cumsum(used)[stop]])]
        return [packed[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist(), strict=False)]


_encoders: dict[bytes, MergeEncoder] = {}


def _encoder(model: bytes) -> MergeEncoder:
    """One encoder for each worker process and model."""
    if model not in _encoders:
        _encoders[model] = MergeEncoder(model)
    return _encoders[model]


def encoder(model: bytes, begin: bool = True, end: bool = True) -> Callable[[Column], Column]:
    """A column function from texts to packed ids (binary). A null text encodes as the empty one."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        own = _encoder(model)
        return pa.array(own.packed((t.as_py() or "" for t in texts), begin, end), pa.binary(), size=len(texts))

    return encode


def decoder(model: bytes) -> Callable[[Column], Column]:
    """A column function from packed ids to text; null stays null."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        own, known = _encoder(model), ids.drop_null()
        texts = [pa.array(own.decoded(known[k : k + 64].to_pylist()), pa.string()) for k in range(0, len(known), 64)]
        places = np.cumsum(ids.is_valid().to_numpy(zero_copy_only=False)) - 1
        return pa.concat_arrays([pa.array([], pa.string()), *texts]).take(pa.array(places, mask=~ids.is_valid().to_numpy(zero_copy_only=False)))

    return decode


def add_token_ids(docs: DataFrame, model_path: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the packed ids of each text, begin and end ids included, and the text they decode to.

    ``ids`` holds little-endian unsigned 32-bit integers, four bytes a token, as training shards
    store them. Null and empty texts have the begin and end ids alone and decode to the empty text.
    Columns of ``docs`` that are called ``ids`` or ``decoded`` are replaced.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    return docs.withColumn(ids, encoder(model)(F.col(text))).withColumn(decoded, decoder(model)(F.col(ids)))
