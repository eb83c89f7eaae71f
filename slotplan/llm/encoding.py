"""Token ids by the tokenizers library, with the ids of words seen before kept at hand."""

from __future__ import annotations

import os
import re
import string
import unicodedata
from array import array
from collections.abc import Callable, Iterable
from pathlib import Path

from slotplan.llm.batches import kept_alone

# White space by Unicode; Python's own \s has four control characters more.
SPACE = "\t-\r \x85\xa0  -     　"
SPACE_BY_SPACE = re.compile(f" (?:[{SPACE}]|$)")
RUNS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
LINE_BREAK = re.compile(f"\n(?<=[^{SPACE}]\n)")
MOST_WORDS_KEPT = 1_000_000
ENDS = ".,;:!?"
LATIN = string.ascii_letters + "".join(map(chr, [*range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]))
MARKS = re.escape(string.punctuation)
NO_SPACE = "\0"  # stands in front of a part that follows without a space
ENDING = re.compile(f"[{MARKS}](?<=[{LATIN}][{MARKS}])[{MARKS}]*(?= |$)")
ACCENT = re.compile("[\u0300-\u036f]")


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes whole texts word by word and remembers the ids of each distinct word.

    That is exact if no token spans the gap between two words: the split of the vocabulary
    must either drop white space or put one space at the front of the word that follows. It
    must also part a letter or digit from the punctuation behind it.
    """

    def __init__(self) -> None:
        self.after_space: dict[str, bytes] = {}
        self.as_is: dict[str, bytes] = {}

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """The ids of each part by itself."""
        raise NotImplementedError

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [None if SPACE_BY_SPACE.search(text) else text.split(" ") for text in texts]
        runs = [RUNS.findall(text) if words is None else words[:1] for text, words in zip(texts, split, strict=True)]
        later = [words[1:] if words else [] for words in split]
        self._learn(self.as_is, runs, "")
        self._learn(self.after_space, later, " ")
        return [b"".join(map(self.as_is.__getitem__, a)) + b"".join(map(self.after_space.__getitem__, b))
                for a, b in zip(runs, later, strict=True)]

    def _learn(self, known: dict[str, bytes], texts: Iterable[list[str]], before: str) -> None:
        words = set().union(*texts)
        if len(self.as_is) + len(self.after_space) + len(words) > MOST_WORDS_KEPT:
            known.clear()
        new = list(words.difference(known))
        # Few words are new once the punctuation at their end is set apart.
        stems = [stem if (stem := word.rstrip(ENDS))[-1:].isalnum() else word for word in new]
        unknown = list(set(stems).difference(known))
        ids = dict(zip(unknown, self.encode_parts([before + stem for stem in unknown]), strict=True))
        ends = list({word[len(stem):] for word, stem in zip(new, stems, strict=True)} - {""})
        end_ids = {"": b""} | dict(zip(ends, self.encode_parts(ends), strict=True))
        known.update(ids)
        known.update({word: known[stem] + end_ids[word[len(stem):]] for word, stem in zip(new, stems, strict=True)})


class Words(dict):
    """Maps a word to its ids, which ``encode`` finds when the word is first asked for.

    Once ``most`` words are known, they step back for new ones. Those asked for again return,
    so common words stay and twice ``most`` are held at most.
    """

    def __init__(self, encode: Callable[[str], bytes], most: int = 300_000):
        super().__init__()
        self.encode, self.most = encode, most
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            ids = self.encode(word)
        if len(self) >= self.most:
            self.earlier = dict(self)
            self.clear()
        self[word] = ids
        return ids


def _ends_in_letter(text: str) -> bool:
    """Whether ``text`` ends in a letter or digit, also once it is normalized."""
    last = text[-1:]
    return last.isalnum() and (last.isascii() or unicodedata.normalize("NFC", last.lower())[-1].isalnum())


class Encoder:
    """Equal to ``Tokenizer.encode(text, add_special_tokens=False)`` of the tokenizers library.

    ``definition`` is the content of a tokenizer's JSON file. The strings of special tokens
    count as ordinary text. Texts are encoded word by word, under the conditions that
    :class:`WordEncoder` names. A line break between words must be a piece of its own or be
    dropped.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.model = self.tokenizer.model
        self.letters = self._letters()
        self.is_latin = re.compile(f" ?[{LATIN}]+").fullmatch
        # What the model gets for a word of English letters: the word or its small letters.
        self.written = next((form for form in (str, str.lower) if self.letters and form(string.ascii_letters)
                             == string.ascii_letters.translate(self.letters)), None)
        self.as_is = Words(self._encode_word)
        self.after_space = Words(self._encode_after_space)

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer gives its model for ``text``."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _letters(self) -> dict[int, str] | None:
        """What the model gets for a space before a word and for each Latin letter, or None if
        it doesn't get Latin words whole."""
        space = "".join(self._pieces(" a")).removesuffix("".join(self._pieces("a")))
        letters = {ord(" "): space} | {ord(letter): "".join(self._pieces(letter)) for letter in LATIN}
        return letters if self._pieces(" " + LATIN) == [(" " + LATIN).translate(letters)] else None

    def _encode_part(self, part: str, before: str = "") -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([before + part], add_special_tokens=False)[0].ids).tobytes()

    def _encode_whole(self, word: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(word)]).tobytes()

    def _encode_word(self, word: str) -> bytes:
        return self._encode(word, "", self.as_is)

    def _encode_after_space(self, word: str) -> bytes:
        if self.written and word.isascii() and word.isalpha():
            return self._encode_whole(self.letters[ord(" ")] + self.written(word))
        if word[0:1] == NO_SPACE:
            return self.as_is[word[1:]]
        if word[0:1] != "\n":
            return self._encode(word, " ", self.after_space)
        return self._encode_part(word) if word[1:2].isspace() else self.as_is["\n"] + self.as_is[word[1:]]

    def _encode(self, word: str, before: str, known: Words) -> bytes:
        if self.letters and self.is_latin(word):
            # Normalizing and splitting such a word takes far longer than its merges.
            return self._encode_whole((before + word).translate(self.letters))
        # Few words are new once the punctuation at their end is set apart.
        stem = word.rstrip(string.punctuation)
        if len(stem) < len(word) and _ends_in_letter(stem):
            return known[stem] + self.as_is[word[len(stem):]]
        return self._encode_part(word, before)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        return [self._encode_text(text) for text in texts]

    def _encode_text(self, text: str) -> bytes:
        if NO_SPACE in text or SPACE_BY_SPACE.search(text):
            return b"".join(map(self.as_is.__getitem__, RUNS.findall(text)))
        # Capitals joined with an accent may become another character than small letters do.
        if self.written is str.lower and not ACCENT.search(text):
            text = text.encode().lower().decode()  # only A-Z
        # A line break stays with the word behind it, which then has no space in front.
        # Punctuation is set apart likewise, as far fewer words are distinct without it.
        first, *later = ENDING.sub(f" {NO_SPACE}\\g<0>", LINE_BREAK.sub(" \n", text)).split(" ")
        return self.as_is[first] + b"".join(map(self.after_space.__getitem__, later))


@kept_alone
def encoder(definition: str) -> Encoder:
    """One encoder for each Python process and vocabulary, so that tasks share its words."""
    return Encoder(definition)


def definition(path: str) -> str:
    """The content of a tokenizer's JSON file, read where the job starts and sent to tasks."""
    return Path(path).read_text(encoding="utf-8")
