"""Token ids of many texts with a tokenizer that never joins words across white space.

Such a tokenizer gives every word the same ids wherever it stands.  So texts
are cut into words by Arrow, each different word is encoded once, and texts
are put together from the results.
"""

from __future__ import annotations

from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers

#: Words whose ids a worker keeps, at about 200 bytes each, and again as many that it met before these.
KEPT_WORDS = 200_000
#: Signs that end a word are tokens of their own, so they may stand apart.  Accents stay with their letter.
_WORD_END = r"(\pL)([^\s\pL\pN\pM]+)(\s)"


class WordTokenizer:
    """Encodes texts by the words in them; ``path`` names a file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._bytes = normalizers.ByteLevel()
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        self._lower = all(self._encode(x) == self._encode(x.lower()) for x in letters)
        self._apart = self._encode("word.,!' x") == self._encode("word .,!' x")
        # Words of letters may skip the tokenizer's search for pieces if it makes no difference.
        probes = ["word", "überprüfung", "ñandú", "éèà", "x"]
        self._direct = self._letters(probes) == {w: self._encode(w) for w in probes}

    def _encode(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words of letters; words that hold other signs once normalised are left out."""
        joined = " ".join(words)
        if self._tokenizer.normalizer is not None:
            joined = self._tokenizer.normalizer.normalize_str(joined)
        pieces = self._bytes.normalize_str(joined).split("Ġ")
        tokenize = self._tokenizer.model.tokenize
        return {
            word: array("I", [t.id for t in tokenize(piece)]).tobytes()
            for word, plain, piece in zip(words, joined.split(" "), pieces, strict=True) if plain.isalpha()
        }

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if w.isalpha()] if self._direct else []
        if plain:
            self._known.update(self._letters(plain))
        self._known.update((w, self._encode(w)) for w in words if w not in self._known)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of every text, as the tokenizer gives them without adding special tokens; a null text has none."""
        texts = pc.fill_null(texts, "")
        # Special tokens count only as they are spelt, so texts that may hold one are left as they are.  So are those
        # with a dotted capital I, which becomes two signs in lower case.
        if not pc.any(pc.match_substring_regex(texts, r"<\||İ")).as_py():
            texts = pc.ascii_lower(texts) if self._lower else texts
            texts = pc.replace_substring_regex(texts, _WORD_END, r"\1 \2\3") if self._apart else texts
        lists = pc.ascii_split_whitespace(texts)
        coded = lists.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if not words:
            return [np.zeros(0, np.uint32)] * len(texts)
        if len(self._known) > KEPT_WORDS:
            self._known, self._older = {}, self._known
        self._known.update((w, self._older[w]) for w in words if w not in self._known and w in self._older)
        self._learn([w for w in words if w not in self._known])
        each = [self._known[w] for w in words]
        sizes = np.fromiter(map(len, each), np.int64, len(each)) // 4
        starts = np.cumsum(sizes) - sizes
        codes = coded.indices.to_numpy()
        lengths = sizes[codes]
        ends = np.cumsum(lengths)
        places = np.repeat(starts[codes] - ends + lengths, lengths) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(each), np.uint32)[places]
        offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        return np.split(ids, np.append(0, ends)[offsets[1:-1]])


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of ``path`` with the words it has met, kept while its process lives."""
    return WordTokenizer(path)
