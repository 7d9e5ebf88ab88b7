"""Count tokens with a tokenizer compiled to finite-state transducers.

A byte-level BPE tokenizer cuts a text into words by the classes of its signs
and merges the bytes of each word.  Both steps are finite-state.  The splitter
looks at a sign and its neighbours.  The transducer reads a word byte by byte,
and each of its transitions says how many tokens the word gains by that byte
(one that completes a longer token may take some back), so the tokens of a
text are the sum over its transitions.

Texts are laid end to end and cut into equal chunks, which are read in
parallel.  A chunk doesn't know the state it is entered in, so reading it
gives a map from that state to the one it leaves.  A prefix scan composes the
maps.  From its first word start on a map is constant, so composing it with
those before it means to read again only the bytes up to there, and these
stretches too are read in parallel.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from scrubline.sources.tables import read_table

#: Signs that are read together, and bytes of a chunk.
BLOCK_SIGNS = 1 << 19
CHUNK_BYTES = 128
#: Compiled states after which a worker starts anew, at about 0.5 KB each.
MOST_STATES = 1 << 18
#: Places of the array in which transitions are looked up together.
LOOKUP_PLACES = 1 << 21
#: Tokens that a text of a training sequence may have.
TOKEN_LIMIT = 512

OTHER, LETTER, NUMBER, SPACE = range(4)
#: No code point from here on is a letter, a number or white space.
CLASSIFIED = 0x34000
#: A long text may be cut here: white space after another sign always starts a word.
_CUT = re.compile(r"(?<=[!-~])(?=[ \n])")


class Merge(NamedTuple):
    """How a token comes about: from two others, at a rank.  Single bytes have rank -1 and no parts."""

    left: int
    right: int
    rank: int


class CountTransducer:
    """The merges of a vocabulary as a transducer over bytes, compiled transition by transition as texts need them.

    A state knows every place where a token that is still incomplete may have
    begun: its bytes so far, the token before it, and the tokens up to there
    less those up to now.  Of the tokens that end with the next byte exactly
    one can follow the token before it, which makes the transducer
    deterministic.
    """

    #: State at the start of a word, and that of a chunk before its first word start.
    START, UNKNOWN = 0, 1

    def __init__(self, tokens: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        self._pairs = {(tokens[a], tokens[b]): (rank, tokens[a + b]) for rank, (a, b) in enumerate(merges)}
        self._made = {tokens[bytes([b])]: Merge(-1, -1, -1) for b in range(256)}
        for (left, right), (rank, made) in self._pairs.items():
            self._made[made] = Merge(left, right, rank)
        self._children: list[dict[int, int]] = [{}]
        self._ends: list[int | None] = [None]
        for data, token in tokens.items():
            if token in self._made:
                self._add(data, token)
        self._follows: dict[tuple[int, int], bool] = {}
        self.forget()

    def _add(self, data: bytes, token: int) -> None:
        node = 0
        for byte in data:
            if byte not in self._children[node]:
                self._children[node][byte] = len(self._children)
                self._children.append({})
                self._ends.append(None)
            node = self._children[node][byte]
        self._ends[node] = token

    def forget(self) -> None:
        """Drop all compiled states."""
        self._states: list[tuple] = [((0, -1, 0),), ()]
        self._numbers = {s: i for i, s in enumerate(self._states)}
        # From a state times 256 plus a byte to the next state times 256 plus 128 plus the gained tokens.
        self._next = {(self.UNKNOWN << 8) + b: (self.UNKNOWN << 8) + 128 for b in range(256)}
        # The same for arrays: a transition has one place there, and the last one used of those that share it is kept.
        self._kept = np.full(LOOKUP_PLACES, -1, np.int32)
        self._found = np.zeros(LOOKUP_PLACES, np.int32)

    def __len__(self) -> int:
        return len(self._states)

    def _edge(self, token: int, side: str) -> list[tuple[int, float]]:
        """The tokens at one edge while ``token`` is put together, each with the rank at which it is merged."""
        edge, until = [], float("inf")
        while token >= 0:
            edge.append((token, until))
            until = self._made[token].rank
            token = getattr(self._made[token], side)
        return edge[::-1]

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether the bytes of two tokens, merged together, end up as these two."""
        if left < 0:
            return True
        if (left, right) not in self._follows:
            self._follows[left, right] = self._stay_apart(self._edge(left, "right"), self._edge(right, "left"))
        return self._follows[left, right]

    def _stay_apart(self, lefts: list[tuple[int, float]], rights: list[tuple[int, float]]) -> bool:
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = lefts[i], rights[j]
            rank, _ = self._pairs.get((a, b), (None, None))
            # Of equal pairs the first in the word is merged first.
            if rank is not None and rank < a_until and rank <= b_until:
                return False
            if a_until == b_until == float("inf"):
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def _transition(self, at: int) -> int:
        """The transition for a state times 256 plus a byte, compiled if it is new."""
        known = self._next.get(at)
        if known is not None:
            return known
        going_on, gained, last = [], 0, -1
        for node, before, tokens in self._states[at >> 8]:
            node = self._children[node].get(at & 255)
            if node is None:
                continue
            token = self._ends[node]
            if token is not None and self._may_follow(before, token):
                gained, last = tokens + 1, token
            if self._children[node]:
                going_on.append((node, before, tokens))
        following = (*((node, before, tokens - gained) for node, before, tokens in going_on), (0, last, 0))
        number = self._numbers.setdefault(following, len(self._states))
        if number == len(self._states):
            self._states.append(following)
        self._next[at] = found = (number << 8) + gained + 128
        return found

    def _step(self, states: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Advance every state by its byte; returns the next states and the gained tokens."""
        at = (states << 8) | data
        places = (at * np.int32(-1640531527)) >> 11 & (LOOKUP_PLACES - 1)
        found = self._found.take(places)
        other = np.flatnonzero(self._kept.take(places) != at)
        if len(other):
            new, which = np.unique(at[other], return_inverse=True)
            values = np.fromiter(map(self._transition, new.tolist()), np.int32, len(new))[which]
            found[other] = values
            # Written one after the other, so that places which several need still hold one transition.
            self._kept[places[other]] = at[other]
            self._found[places[other]] = values
        return found >> 8, (found & 255) - 128

    def _read(self, state: int, data: bytes) -> list[int]:
        """Gained tokens of each byte of one stretch without a word start."""
        gained = []
        for byte in data:
            found = self._transition((state << 8) + byte)
            state = found >> 8
            gained.append((found & 255) - 128)
        return gained

    def gains(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Gained tokens of each byte; ``starts`` marks the first byte of every word, that of ``data`` included."""
        n_chunks = -(-len(data) // CHUNK_BYTES)
        rest = n_chunks * CHUNK_BYTES - len(data)
        chunks = np.pad(data, (0, rest)).reshape(n_chunks, CHUNK_BYTES)
        inside = ~np.pad(starts, (0, rest), constant_values=True).reshape(n_chunks, CHUNK_BYTES)
        gained = np.empty((CHUNK_BYTES, n_chunks), np.int8)
        states = np.full(n_chunks, self.UNKNOWN, np.int32)
        # All chunks take a step together, so the bytes of a step are laid side by side.
        for i, (signs, goes_on) in enumerate(zip(chunks.T.astype(np.int32), np.ascontiguousarray(inside.T), strict=True)):
            states, gained[i] = self._step(states * goes_on, signs)
        gained = gained.T.ravel()[:len(data)]

        # Compose the maps: a constant one decides the state after it, whatever comes before it.  So each stretch of
        # bytes that were read without a state begins after such a chunk and ends at the next word start, maybe
        # some chunks later.
        constant = np.flatnonzero(~inside.all(axis=1))
        at = (constant + 1) * CHUNK_BYTES
        open_ = at < len(data)
        open_[open_] = ~starts[at[open_]]
        at, states = at[open_], states[constant[open_]]
        words = np.append(np.flatnonzero(starts), len(data))
        ends = words[np.searchsorted(words, at)]
        for _ in range(CHUNK_BYTES):
            if not len(at):
                break
            states, gained[at] = self._step(states, data[at])
            at = at + 1
            left = at < ends
            at, ends, states = at[left], ends[left], states[left]
        for begin, end, state in zip(at.tolist(), ends.tolist(), states.tolist(), strict=True):
            gained[begin:end] = self._read(state, data[begin:end].tobytes())
        return gained


class Splitter:
    """Marks where the words of a byte-level tokenizer start.

    A word is a run of letters, of numbers or of other signs, each with the
    blank before it, or white space up to the last sign before such a run.
    English endings such as 's are words of their own.
    """

    def __init__(self):
        codes = np.array([c for c in range(CLASSIFIED) if not 0xD800 <= c < 0xE000])
        signs = "".join(map(chr, codes.tolist()))
        self._classes = np.full(CLASSIFIED + 1, OTHER, np.uint8)
        # The library that cuts the texts says what is a letter to it.
        for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
            marked = normalizers.Replace(Regex(pattern), chr(CLASSIFIED)).normalize_str(signs)
            self._classes[codes[np.frombuffer(marked.encode("utf-32-le"), np.uint32) == CLASSIFIED]] = kind

    def starts(self, codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Whether a word starts at each code point; ``firsts`` are the places where texts start."""
        kinds = self._classes[np.minimum(codes, CLASSIFIED)]
        first = np.zeros(len(codes) + 3, bool)
        first[firsts] = True
        first[len(codes):] = True
        space = kinds == SPACE
        before, after = np.roll(kinds, 1), np.append(space[1:], True) | first[1:len(codes) + 1]
        starts = np.where(
            space, (before != SPACE) | ~after,
            np.where(before == SPACE, np.roll(codes, 1) != ord(" "), before != kinds),
        )
        starts |= first[:len(codes)]
        quotes = np.flatnonzero(starts & (codes == ord("'")))
        if len(quotes):
            following = np.append(codes, [0, 0])
            one, two = following[quotes + 1], following[quotes + 2]
            short = np.isin(one, [ord(c) for c in "stmd"]) & ~first[quotes + 1]
            long = np.zeros(len(quotes), bool)
            for a, b in ("re", "ve", "ll"):
                long |= (one == ord(a)) & (two == ord(b))
            long &= ~first[quotes + 1] & ~first[quotes + 2]
            starts = np.append(starts, [False] * 3)
            starts[quotes[short | long] + 1] = False
            starts[quotes[short] + 2] = True
            starts[quotes[long] + 3] = True
            starts = starts[:len(codes)]
        return starts


def _byte_signs() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for."""
    # Visible Latin-1 signs stand for themselves; the other bytes follow in order from code point 256.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenCounter:
    """Counts the tokens of texts for a byte-level BPE file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model, cut = config["model"], config["pre_tokenizer"] or {}
        extra = config["added_tokens"]
        if (
            model["type"] != "BPE" or config["normalizer"] or cut.get("type") != "ByteLevel" or cut["add_prefix_space"]
            or not cut.get("use_regex", True) or model["dropout"] or model["ignore_merges"]
            or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in extra)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        signs = _byte_signs()
        special = {t["content"] for t in extra}
        self._special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        tokens = {bytes(signs[c] for c in t): i for t, i in model["vocab"].items() if t not in special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._transducer = CountTransducer(tokens, [tuple(bytes(signs[c] for c in t) for t in m) for m in merges])
        self._splitter = Splitter()

    def _pieces(self, texts: list[str]) -> Iterator[tuple[int, str]]:
        """The texts without special tokens, long ones cut, each with its text's place."""
        for i, text in enumerate(texts):
            for piece in self._special.split(text):
                begin = 0
                while len(piece) - begin > BLOCK_SIGNS and (cut := _CUT.search(piece, begin + BLOCK_SIGNS)):
                    yield i, piece[begin:cut.start()]
                    begin = cut.start()
                yield i, piece[begin:]

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        counts = np.array([len(self._special.findall(t)) for t in texts], np.int64)
        owners: list[int] = []
        held: list[str] = []
        size = 0
        for owner, piece in self._pieces(texts):
            if piece:
                owners.append(owner)
                held.append(piece)
                size += len(piece)
            if size >= BLOCK_SIGNS:
                np.add.at(counts, owners, self._count(held))
                owners, held, size = [], [], 0
        if held:
            np.add.at(counts, owners, self._count(held))
        return counts

    def _count(self, pieces: list[str]) -> np.ndarray:
        if len(self._transducer) > MOST_STATES:
            self._transducer.forget()
        whole = "".join(pieces)
        codes = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        firsts = np.cumsum([0, *map(len, pieces[:-1])])
        starts = self._splitter.starts(codes, firsts)
        data = np.frombuffer(whole.encode(), np.uint8)
        if len(data) > len(codes):
            # Bytes 128 to 191 continue a sign.
            places = np.flatnonzero((data & 0xC0) != 0x80)
            firsts = places[firsts]
            words = np.zeros(len(data), bool)
            words[places[starts]] = True
            starts = words
        return np.add.reduceat(self._transducer.gains(data, starts), firsts, dtype=np.int64)


@cache
def token_counter(path: str) -> TokenCounter:
    """The counter for the tokenizer file ``path`` with the states it has compiled, kept while its process lives."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """How many tokens the whole text of each document has.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers``
    library on every executor.  The result has ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit``, whether there are more than ``limit``.
    The counts equal the library's without added special tokens; a special
    token spelt out in a text counts as one.  A null or empty text has none.
    Repeated rows are counted each for themselves.
    """

    @F.arrow_udf("bigint")
    def n_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(token_counter(tokenizer).count(texts.to_pylist()))

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = rows.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), n_tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every stored document, by default for the byte-level tokenizer in the folder TOKENIZER_DIR."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, base, "documents"), tokenizer)
