"""Token ids from a tokenizer file, with every different word encoded once for many texts.

Both kinds of vocabulary used here split a text before merging, never merge across the start
of white space, and keep letters apart from the punctuation after them.  So texts are cut at
single spaces and line ends, and the different words of a few megabytes of text are encoded by
the ``tokenizers`` library: plain letters go straight to its merging model, anything else
through the whole tokenizer.  Texts with runs of white space, where a cut could change the
result, are encoded whole.
"""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TEXT_AT_ONCE = 4 << 20  # bytes of text whose words are looked up together
WORDS_KEPT = 250_000  # words whose ids an encoder remembers from earlier texts, about 40 bytes each
# Separators that Python counts as white space but the tokenizers do not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_RARE_SPACES = [chr(c) for c in range(0x3001) if chr(c).isspace() and chr(c) not in " \n"]
_MARKS = frozenset(".,;:!?)")
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# Letters, then perhaps anything that starts with an ASCII digit or mark other than an apostrophe.
_WORD = re.compile(f"([{_LETTERS}]+)([!-&(-@\\[-`{{-~].*)?", re.DOTALL)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the TOKENIZER_DIR variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> str:
    """The character that stands for each byte in byte-level vocabularies: itself if it can be
    printed, else one of those after U+00FF, in order."""
    plain = [33 <= b <= 126 or 161 <= b <= 172 or b >= 174 for b in range(256)]
    return "".join(chr(b) if plain[b] else chr(256 + plain[:b].count(False)) for b in range(256))


_WRITTEN = _byte_letters()
_SPACE = _WRITTEN[ord(" ")]


def _single_spaced(texts: pa.Array) -> np.ndarray:
    """Whether white space stands alone everywhere in a text, and only between words."""
    single = pc.invert(pc.match_substring_regex(texts, r"^$|^[ \n]|[ \n]$|[ \n][ \n]")).to_numpy(zero_copy_only=False)
    single = single.copy()
    for i in np.flatnonzero(pc.match_substring_regex(texts, f"[{''.join(_RARE_SPACES)}]")):
        text = texts[int(i)].as_py()
        single[i] = (len(" ".join(text.split())) == len(text)) and not any(c in text for c in _SEPARATORS)
    return single


class KnownWords:
    """Ids of words met before, in a few arrays rather than an object for each word.

    The first words met are kept, which are mostly the common ones.
    """

    def __init__(self):
        self._words = pa.array([], pa.string())
        self._ids, self._sizes = np.empty(0, np.uint32), np.empty(0, np.int32)

    def ids(self, words: pa.Array, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of ids, and where in it each of the (different) words begins and how many it
        has.  ``encode`` is asked for new words only."""
        place = pc.fill_null(pc.index_in(words, self._words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        new = np.flatnonzero(place < 0)
        place[new] = len(self._sizes) + np.arange(len(new))
        fresh = words.take(pa.array(new))
        own_ids, own_sizes = encode(fresh.to_pylist())
        ids, sizes = np.concatenate([self._ids, own_ids]), np.concatenate([self._sizes, own_sizes])
        starts = np.cumsum(sizes, dtype=np.int32) - sizes
        room = WORDS_KEPT - len(self._sizes)
        if room > 0 and len(new):
            self._words = pa.concat_arrays([self._words, fresh[:room]])
            self._sizes = sizes[:len(self._words)].copy()
            self._ids = ids[:self._sizes.sum()].copy()
        return ids, starts[place], sizes[place]


class WordEncoder:
    """Encodes texts to ids (unsigned 32-bit), without special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their strings are ordinary text here
        self._merge = self._tokenizer.model.tokenize
        # A vocabulary without a normalizer keeps case and spells the space before a word.
        self._keeps_space = self._tokenizer.normalizer is None
        self._encode_rest = lru_cache(1_000)(self.encode_whole)
        self._after_space, self._first = KnownWords(), KnownWords()

    @property
    def highest_id(self) -> int:
        return max(self._tokenizer.get_vocab(with_added_tokens=True).values(), default=0)

    def encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str], space: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that follow a space, or that begin a line if ``space`` is empty, and
        the number of ids of each."""
        merge, keeps_space = self._merge, self._keeps_space
        before = _SPACE if space and keeps_space else ""
        ids, sizes = array("I"), array("i")
        for word in words:
            letters, rest = (word[:-1], word[-1]) if word[-1] in _MARKS else (word, "")
            plain = letters.isascii() and letters.isalpha()
            if not plain and (match := _WORD.fullmatch(word)):
                letters, rest = match.groups("")
            if plain or match:
                spelled = letters if keeps_space else letters.lower()
                own = [token.id for token in merge(
                    before + (spelled if plain else charmap_decode(spelled.encode(), "strict", _WRITTEN)[0]))]
                if rest:
                    own += self._encode_rest(rest)
            else:
                own = self.encode_whole(space + word)
            ids.extend(own)
            sizes.append(len(own))
        return np.frombuffer(ids, np.uint32), np.frombuffer(sizes, np.int32)

    def encode(self, texts: Iterable[str | None] | pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn; a null text has none."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
        portion = (np.cumsum(sizes, dtype=np.int64) - sizes) // TEXT_AT_ONCE
        cuts = np.flatnonzero(np.diff(portion, prepend=-1))
        for begin, end in zip(cuts, np.append(cuts[1:], len(texts))):
            yield from self._encode_together(pc.fill_null(texts[begin:end], ""))

    def _encode_together(self, texts: pa.Array) -> Iterator[np.ndarray]:
        single = _single_spaced(texts)
        by_words = iter(self._encode_by_words(texts.filter(pa.array(single))))
        rest = iter(texts.filter(pa.array(~single)))
        for own in single:
            yield next(by_words) if own else np.array(self.encode_whole(next(rest).as_py()), "<u4")

    def _encode_by_words(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of single-spaced texts; a word is looked up once, however often they hold it."""
        if not len(texts):
            return []
        if not self._keeps_space:  # such a vocabulary has no capitals, so fewer words differ
            texts = pc.ascii_lower(texts)
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " \n "), " ")
        words = split.flatten().dictionary_encode()
        places, distinct = words.indices.to_numpy(), words.dictionary
        text_starts = split.offsets.to_numpy()
        # Words that begin a text or a line have no space before them, and entries of their own.
        begins = text_starts[:-1]
        line_end = pc.index(distinct, "\n").as_py()
        if line_end >= 0:
            begins = np.union1d(begins, np.flatnonzero(places == line_end) + 1)
        first, own = np.unique(places[begins], return_inverse=True)
        places = places.copy()
        places[begins] = len(distinct) + own
        if line_end >= 0:  # a line end has no space before it either
            places[places == line_end] = len(distinct) + len(first)
            first = np.append(first, line_end)

        ids, starts, sizes = self._after_space.ids(distinct, lambda new: self._encode_words(new, " "))
        first_ids, first_starts, first_sizes = self._first.ids(
            distinct.take(pa.array(first)), lambda new: self._encode_words(new, ""))
        starts = np.concatenate([starts, first_starts + np.int32(len(ids))])
        ids, sizes = np.concatenate([ids, first_ids]), np.concatenate([sizes, first_sizes])
        taken = sizes[places]
        ends = np.concatenate([[0], np.cumsum(taken, dtype=np.int32)]).astype(np.int32)
        source = np.repeat(starts[places] - ends[:-1], taken)
        source += np.arange(len(source), dtype=np.int32)
        return np.split(ids[source], ends[text_starts[1:-1]])


@cache
def encoder(path: str) -> WordEncoder:
    """One encoder per process and file, which is read once."""
    return WordEncoder(path)
