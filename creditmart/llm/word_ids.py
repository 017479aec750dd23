"""Token ids of texts under a lower-casing BPE vocabulary with word ends, word by word.

Such a tokenizer drops white space and never merges across it, so a text's ids are its
words' ids in turn.  Each distinct word is encoded once and then looked up.
"""

from __future__ import annotations

import ctypes
import json
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Sequence, WhitespaceSplit

# Words of these characters are already in normal form and have simple lower case.
PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
LETTERS = "a-zß-öø-ÿ"  # of such words in lower case
SPECIAL = "<|"  # starts the special tokens
END = "</w>"
# Words, and parts of words, kept with their ids; a table starts again when it is full.
REMEMBERED = 400_000


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, as the tokenizer in the file does."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        self.full = Tokenizer.from_str(json.dumps(spec))
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.part = re.compile(pattern.replace(r"\p{L}", LETTERS).replace(r"\p{N}", "0-9"))
        # The same model for parts that are lower-cased and split already.
        self.merges = Tokenizer(self.full.model)
        later = range(1, len(spec["pre_tokenizer"]["pretokenizers"]))
        self.merges.pre_tokenizer = Sequence([WhitespaceSplit(), *(self.full.pre_tokenizer[i] for i in later)])
        self.ends = np.zeros(self.full.get_vocab_size(), bool)
        self.ends[[i for token, i in self.full.get_vocab().items() if token.endswith(END)]] = True
        self.ids: dict[str, bytes] = {"": b""}
        self.parts: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        """Encode the words and keep their ids.  Words share parts: letters without case and marks."""
        plain = [w for w in words if PLAIN.fullmatch(w) and SPECIAL not in w]
        parts = [self.part.findall(w.lower()) for w in plain]
        if len(self.parts) > REMEMBERED:
            self.parts = {}
        if new := list({p for found in parts for p in found}.difference(self.parts)):
            ids = np.array(self.merges.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids, "<u4")
            bounds = [0, *(4 * np.flatnonzero(self.ends[ids]) + 4).tolist()]
            data = ids.tobytes()
            self.parts.update((p, data[a:b]) for p, a, b in zip(new, bounds, bounds[1:]))
        self.ids.update((w, b"".join(map(self.parts.__getitem__, found))) for w, found in zip(plain, parts))
        if rest := list(set(words).difference(plain)):
            for w, found in zip(rest, self.full.encode_batch_fast(rest, add_special_tokens=False)):
                self.ids[w] = np.array(found.ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The text's ids; null is read as empty."""
        words = (text or "").replace("\n", " ").split(" ")
        if new := set(words).difference(self.ids):
            if len(self.ids) > REMEMBERED:
                self.ids = {"": b""}
                new = set(words) - {""}
            self.learn(list(new))
        return b"".join(map(self.ids.__getitem__, words))


def release_memory() -> None:
    """Give memory that is no longer used back to the system.

    Python workers outlive their tasks and would keep it, although other processes of the executor may need it.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # of the GNU C library
        trim(0)
