"""Fast tokenizing with public tokenizer files: each distinct word is encoded once.

Both encoders hand unknown words to the tokenizers library in one call per batch and
remember the outcome, up to ``remembered`` words. Texts that hold one of the
tokenizer's special strings go to the library whole.
"""

from __future__ import annotations

import json
import os
import re
import sys
from itertools import chain
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

LONG_WORD = 200
# White space as Unicode's White_Space property defines it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"


def kept(kind: type, *settings):
    """``kind(*settings)``, made once for each Python worker and kept for its later tasks.

    Encoders know more words with each task, and the tokenizers library doesn't give back all memory
    of a discarded tokenizer. Workers get this module's code anew with each task, so what they
    keep is held by a module of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    held = vars(sys.modules.setdefault("courtlake_worker", ModuleType("courtlake_worker")))
    key = f"{kind.__name__} {hash(settings)}"
    if key not in held:
        held[key] = kind(*settings)
    return held[key]


def special_strings(spec: str) -> re.Pattern | None:
    """The special strings of a tokenizer file's content, as one pattern."""
    found = [re.escape(token["content"]) for token in json.loads(spec).get("added_tokens", [])]
    return re.compile("|".join(found)) if found else None


class WordIds:
    """Token ids of texts under a tokenizer that drops white space, as little-endian
    unsigned 32-bit integers.

    Where the tokenizer ignores case and keeps letters and marks apart, a word's ids are put together
    from those of its letters and of the marks after them. Many words differ in these only, so
    only the parts are remembered.
    """

    SEPARATOR = "\x00"
    # The tokenizer's own rule for cutting texts, under which ``PARTS`` holds.
    APART = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"
    PARTS = "^(?P<letters>[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+)(?P<marks>[!-&(-/:-@\\[-`{-~]*)$"
    # Workers hold this memory also while later steps run: about 40 MB.
    remembered = 300_000

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.special = special_strings(spec)
        self.parts: dict[str, bytes] = {"": b""}
        (self.separator,) = self.tokenizer.encode(self.SEPARATOR, add_special_tokens=False).ids
        content = json.loads(spec)
        ignores_case = {"type": "Lowercase"} in (content.get("normalizer") or {}).get("normalizers", [])
        first = (content.get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0]
        self.apart = ignores_case and first.get("pattern") == {"Regex": self.APART}

    def encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def __call__(self, texts: list[str]) -> list[bytes]:
        lines = pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " ")
        words = pc.split_pattern(lines, " ")
        distinct = words.flatten().dictionary_encode()
        found = self._ids(distinct.dictionary).take(distinct.indices)
        # The ids of all words stand one after another, so a text's ids are a slice of them.
        _, ends, ids = found.buffers()
        ids = memoryview(ids or b"")
        cuts = np.frombuffer(ends, dtype=np.int64)[words.offsets.to_numpy()].tolist() if len(found) else [0] * (len(texts) + 1)
        return [
            self.encode(text) if self.special and self.special.search(text) else bytes(ids[start:end])
            for text, start, end in zip(texts, cuts, cuts[1:], strict=False)
        ]

    def _ids(self, words: pa.Array) -> pa.Array:
        """The ids of each word."""
        if not self.apart:
            return self._of_parts(words)
        cut = pc.extract_regex(words, self.PARTS)  # null: the word stays whole
        letters = pc.coalesce(pc.utf8_lower(pc.struct_field(cut, "letters")), words)
        ids = self._of_parts(pa.concat_arrays([letters, pc.fill_null(pc.struct_field(cut, "marks"), "")]))
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], pa.scalar(b"", pa.large_binary()))

    def _of_parts(self, parts: pa.Array) -> pa.Array:
        """The ids of strings that the tokenizer encodes on their own."""
        distinct = parts.dictionary_encode()
        names = distinct.dictionary.to_pylist()
        found = list(map(self.parts.get, names))
        new = [i for i, ids in enumerate(found) if ids is None]
        if len(self.parts) + len(new) > self.remembered:  # keep what is still in use
            self.parts = {name: ids for name, ids in zip(names[: self.remembered], found, strict=False) if ids is not None}
        for i, ids in zip(new, self._encoded([names[i] for i in new]), strict=True):
            found[i] = ids
            if len(names[i]) <= LONG_WORD and len(self.parts) < self.remembered:
                self.parts[names[i]] = ids
        return pa.array(found, pa.large_binary()).take(distinct.indices)

    def _encoded(self, words: list[str]) -> list[bytes]:
        """Encode the words joined into long lines, which takes the library half the time."""
        plain = [word for word in words if self.SEPARATOR not in word and len(word) <= LONG_WORD]
        gap = f" {self.SEPARATOR} "
        known: dict[str, bytes] = {}
        for first in range(0, len(plain), 2000):
            line = plain[first : first + 2000]
            (found,) = self.tokenizer.encode_batch_fast([gap.join(line)], add_special_tokens=False)
            ids = np.array(found.ids, dtype="<u4")
            ends = np.append(np.flatnonzero(ids == self.separator), len(ids)).tolist()
            if len(ends) != len(line):  # a word that changes its neighbours: never join these
                continue
            raw, start = ids.tobytes(), 0
            for word, end in zip(line, ends, strict=True):
                known[word] = raw[4 * start : 4 * end]
                start = end + 1
        return [known[word] if word in known else self.encode(word) for word in words]


class TokenCounter:
    """Number of tokens of texts under a byte-level tokenizer that keeps white space.

    ``whole`` holds the strings proven to be one token; only other stretches of text
    are merged by the library. A stretch is a run without white space and the blank
    before it, or a run of white space up to that blank: no token crosses its ends.
    """

    STRETCH = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
    NEWLINE = "\n"
    remembered = 800_000

    def __init__(self, spec: str, whole: tuple[str, ...]):
        self.tokenizer = Tokenizer.from_str(spec)
        self.special = special_strings(spec)
        self.whole = dict.fromkeys(whole, 1)
        self.known = dict(self.whole)
        (self.newline,) = self.tokenizer.encode(self.NEWLINE, add_special_tokens=False).ids

    def count(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __call__(self, texts: list[str]) -> list[int]:
        split = [self.STRETCH.findall(text) for text in texts]
        self._learn(set(chain.from_iterable(split)) - self.known.keys())
        return [
            self.count(text) if self.special and self.special.search(text) else self._summed(parts)
            for text, parts in zip(texts, split, strict=True)
        ]

    def _summed(self, parts: list[str]) -> int:
        try:
            return sum(map(self.known.__getitem__, parts))
        except KeyError:  # a long word, or a run of white space
            return sum([self.known[part] if part in self.known else self.count(part) for part in parts])

    def _learn(self, parts: set[str]) -> None:
        """Merge the stretches that aren't whole tokens, joined into long texts by newlines."""
        if len(self.known) + len(parts) > self.remembered:
            self.known = dict(self.whole)
        plain = [part for part in parts if not part.isspace() and len(part) <= LONG_WORD][: self.remembered]
        lines = [plain[i : i + 2000] for i in range(0, len(plain), 2000)]
        for line, found in zip(
            lines,
            self.tokenizer.encode_batch_fast([self.NEWLINE.join(line) for line in lines], add_special_tokens=False),
            strict=True,
        ):
            ids = np.array(found.ids)
            ends = np.append(np.flatnonzero(ids == self.newline), len(ids))
            counts = np.diff(ends, prepend=-1) - 1
            if len(counts) != len(line):
                counts = map(self.count, line)
            self.known.update(zip(line, map(int, counts), strict=True))


def whole_tokens(spec: str) -> tuple[str, ...]:
    """The vocabulary strings that, standing alone as a stretch of text, encode as exactly
    one token. Each is proven by encoding it."""
    tokenizer = Tokenizer.from_str(spec)
    strings = sorted(set(tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=False)))
    special = special_strings(spec)
    alone = [text for text in strings if TokenCounter.STRETCH.fullmatch(text) and not (special and special.search(text))]
    encoded = tokenizer.encode_batch_fast(alone, add_special_tokens=False)
    return tuple(text for text, found in zip(alone, encoded, strict=True) if len(found.ids) == 1)
