"""Encoding texts with a ``tokenizers`` vocabulary file inside tasks."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: What a text can be cut before and after, besides before single spaces, so that the parts encode as
#: they do in the text: whole runs of common signs behind a letter or digit, with no apostrophe among them.
#: The first is for vocabularies that drop white space, where the run may also follow that; the second is
#: for byte-level ones, which join a space to what follows.
SIGNS = "[!-&(-/:-@\\[-^`{-~\xa1\xab\xbb\xbf\u2010-\u2027\u3001\u3002\u3008-\u3011\uff01\uff0c\uff1a\uff1b\uff1f]"
WORDS = re.compile(rf"{SIGNS}(?<=[^\W_].|\s.){SIGNS}*+(?![^\w\s]|_)")
SPACED_WORDS = re.compile(rf"{SIGNS}(?<=[^\W_].){SIGNS}*+(?![^\w\s]|_)")
#: White space to Python but not to the tokenizers, and a letter that lower case takes apart.
SPECIAL = ("\x1c", "\x1d", "\x1e", "\x1f", "\u0130")
#: A space amid or at the end of white space, and the place before a space between two words.
INNER_SPACE = re.compile(r" (?<=\s )(?:\s|\Z)")
BEFORE_SPACE = re.compile(r"(?<=\S)(?= \S)")
#: Words given to the tokenizer at once, which needs far more memory for them than their ids take.
AT_ONCE = 2000
#: Characters of texts whose new words are looked for together.
TOGETHER = 1 << 21


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, each different word once.

    The words used last are remembered, up to about ``most_words`` at some 200
    bytes each. Texts with the string of an added token, with a special
    character or with uncomposed accents could be cut wrongly and are encoded
    whole.
    """

    def __init__(self, file: str, cut: re.Pattern, most_words: int = 700_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's core is the only one it may use
        self.tokenizer = Tokenizer.from_file(file)
        self.cut, self.most_words = cut, most_words
        self.recent, self.older = {}, {}
        added = self.tokenizer.get_added_tokens_decoder()
        self.uncut = [*SPECIAL, *(token.content for token in added.values())]
        # A vocabulary marks the tokens that end a word, or else those that begin one after a space.
        self.suffix = self.tokenizer.model.end_of_word_suffix
        vocabulary = self.tokenizer.get_vocab()
        self.edges = np.zeros(max(vocabulary.values()) + 1, bool)
        self.edges[[number for token, number in vocabulary.items() if (token.endswith(self.suffix) if self.suffix else token[0] == "\u0120")]] = True

    @classmethod
    def of_worker(cls, file: str, cut: re.Pattern) -> Encoder:
        """The one encoder of this worker process, which keeps its words from task to task."""
        kept = cls.__dict__.get("kept")
        if not kept or kept[0] != (file, cut):
            cls.kept = kept = ((file, cut), cls(file, cut))
        return kept[1]

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        return (array("I", found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def _is_plain(self, word: str) -> bool:
        """Whether a word is of letters alone, after a space."""
        return word[:1] == " " and word[1:].isalpha()

    def _encode_plain(self, words: list[str]) -> Iterable[bytes]:
        """Encode plain words as one text, which takes half the time, and part its ids at the marked tokens."""
        found, = self._encode(["".join(words)])
        edges = np.flatnonzero(self.edges[np.frombuffer(found, "<u4")])
        if len(edges) != len(words):  # a letter that the tokenizer takes for something else
            return self._encode(words)
        starts = [0, *(4 * edges + 4).tolist()] if self.suffix else [*(4 * edges).tolist(), len(found)]
        return [found[start:end] for start, end in pairwise(starts)]

    def _known(self, words: list[str]) -> list[bytes]:
        """The ids of each of these different words, which are then among the recent ones."""
        known = list(map(self.recent.get, words))
        missing = [at for at, found in enumerate(known) if found is None]
        new = []
        for at in missing:
            word = words[at]
            if word in self.older:
                self.recent[word] = self.older[word]
            else:
                new.append(word)
        plain = [word for word in new if self._is_plain(word)]
        others = [word for word in new if not self._is_plain(word)]
        for encode, some in (self._encode_plain, plain), (self._encode, others):
            for at in range(0, len(some), AT_ONCE):
                self.recent.update(zip(some[at:at + AT_ONCE], encode(some[at:at + AT_ONCE]), strict=True))
        for at in missing:
            known[at] = self.recent[words[at]]
        return known

    def _marked(self, text: str) -> str:
        """Mark where a text can be cut so that its parts encode as they do together; one that holds the mark itself never gets here."""
        if INNER_SPACE.search(text):
            return BEFORE_SPACE.sub("\x1c", text)
        return self.cut.sub("\x1c\\g<0>\x1c", text).replace(" ", "\x1c ").replace("\x1c\x1c", "\x1c")

    def _encode_marked(self, texts: list[str]) -> Iterator[bytes]:
        """Look up each different word once, and place its ids wherever it stands in the texts."""
        parts = pc.split_pattern(pa.array(texts, pa.large_string()), "\x1c")
        coded = parts.flatten().dictionary_encode()
        # to_pylist would make an Arrow scalar of each word first.
        words, which = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        known = self._known(words)
        ids = np.frombuffer(b"".join(known), "<u4")
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        counts, firsts = sizes[which], (np.cumsum(sizes) - sizes)[which]
        ends = np.cumsum(counts)
        found = ids[np.repeat(firsts - ends + counts, counts) + np.arange(counts.sum())]
        bounds = np.append(0, ends)[parts.offsets.to_numpy()].tolist()
        return (found[start:end].tobytes() for start, end in pairwise(bounds))

    def _encode_together(self, texts: list[str]) -> Iterator[bytes]:
        whole = [any(map(text.__contains__, self.uncut)) or not is_normalized("NFC", text) for text in texts]
        cut = self._encode_marked([self._marked(text) for text, uncut in zip(texts, whole, strict=True) if not uncut])
        if len(self.recent) > self.most_words // 2:
            self.recent, self.older = {}, self.recent
        for text, uncut in zip(texts, whole, strict=True):
            yield from self._encode([text]) if uncut else [next(cut)]

    def __call__(self, texts: Iterable[str]) -> Iterator[bytes]:
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= TOGETHER:
                yield from self._encode_together(held)
                held, size = [], 0
        if held:
            yield from self._encode_together(held)
