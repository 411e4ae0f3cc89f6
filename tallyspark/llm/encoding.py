"""Token ids of whole texts with a public tokenizer file, several times faster by remembering words."""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Callable
from functools import lru_cache

MARKS = string.punctuation.replace("'", "")
LETTERS = string.ascii_letters + "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())
# A word of Latin letters with nothing after it but punctuation; both parts are encoded on their own.
_PUNCTUATED = re.compile(f"([{LETTERS}]+)([{re.escape(MARKS)}]*)")


class _Memory(dict):
    """Remembers what ``find`` gives for a key."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self._find = find

    def __missing__(self, key: str) -> bytes:
        found = self[key] = self._find(key)
        return found


class TextEncoder:
    """Encodes texts with a ``tokenizers`` JSON file; ids come as little-endian unsigned 32-bit bytes.

    When the tokenizer drops white space, a text's ids are those of its words put
    together, so each worker keeps the ids of the words it has met and, for longer,
    of their parts without punctuation (about ``max_words`` and twice as many; a
    full memory is emptied, which costs time but changes no id).  Latin letters go
    straight to the tokenizer's model, each in the form that the steps before it give it.
    Special-token strings inside a text are ordinary text.  A null text is empty.
    """

    def __init__(self, path: str, max_words: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._max_words = max_words
        one = lambda text: self._tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = one(" Ab \n ab") == one("Ab") + one("ab")
        self._forms = self._letter_forms() if self.by_word else {}
        tokenize = self._tokenizer.model.tokenize
        self._parts = _Memory(lambda letters: array("I", [token.id for token in tokenize(letters)]).tobytes())
        self._marks = _Memory(lambda marks: self._encode([marks])[0])
        by_letter = lambda w: list(array("I", self._parts[w.translate(self._forms)]))
        self._plain = bool(self._forms) and all(one("Ab" + m + m) == one("Ab") + one(m + m) for m in MARKS) and all(
            one(w) == by_letter(w) for w in (LETTERS, LETTERS[::-1], "words", "A"))
        self._words = _Memory(self._word)
        self.vocabulary = self._tokenizer.get_vocab_size(with_added_tokens=True)

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _letter_forms(self) -> dict[int, str]:
        """What the model gets for each Latin letter inside a word; empty if that isn't clear for all of them."""
        before, forms = self._tokenizer.pre_tokenizer, {}
        normal = self._tokenizer.normalizer.normalize_str if self._tokenizer.normalizer else str
        for letter in LETTERS if before else "":
            pieces = before.pre_tokenize_str(normal(f"x{letter}x"))
            if len(pieces) != 1 or pieces[0][0][:1] != "x" or pieces[0][0][-1:] != "x":
                return {}
            forms[ord(letter)] = pieces[0][0][1:-1]
        return forms

    def _word(self, word: str) -> bytes:
        match = _PUNCTUATED.fullmatch(word) if self._plain else None
        if match is None:
            return self._encode([word])[0]
        letters, marks = match.groups()
        ids = self._parts[letters.translate(self._forms)]
        return ids + self._marks[marks] if marks else ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as bytes, four per id."""
        if not self.by_word:
            return self._encode([t or "" for t in texts])
        out = []
        for start in range(0, len(texts), 500):
            for memory, most in ((self._words, 1), (self._parts, 2), (self._marks, 1)):
                if len(memory) > most * self._max_words:
                    memory.clear()
            known = self._words.__getitem__
            out += [b"".join(map(known, (t or "").replace("\n", " ").split(" "))) for t in texts[start:start + 500]]
        return out


@lru_cache(maxsize=2)
def text_encoder(path: str, max_words: int = 400_000) -> TextEncoder:
    """The worker process's encoder for a tokenizer file; it keeps its words, some 600 bytes for each of ``max_words``."""
    return TextEncoder(path, max_words)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
