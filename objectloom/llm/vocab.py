"""Tokenizer files and the text range in which pieces can be looked up one by one."""

from __future__ import annotations

import functools
import os
import re

# Any character outside printable ASCII, common white space and Latin letters.
# Within this range the split patterns below agree with every Unicode table;
# a text holding any other character is left to the tokenizer library.
UNCOMMON = re.compile("[^\t\n\r -~¡-ɏ]")

LETTER = r"[^\W\d_²³¹¼-¾]"
NUMBER = r"[\d²³¹¼-¾]"
OTHER = r"(?:[^\s\w]|_)"


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, to send to tasks that cannot see the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@functools.lru_cache(maxsize=4)
def load_tokenizer(spec: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(spec)


def added_strings(tok) -> list[str]:
    return [t.content for t in tok.get_added_tokens_decoder().values()]


def byte_alphabet() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each
    byte: printable Latin-1 bytes stand for themselves, the others follow
    from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_LETTERS = byte_alphabet()


def byte_letters(piece: str) -> str:
    """``piece`` as byte-level vocabularies spell it."""
    return piece.encode("utf-8").decode("latin-1").translate(BYTE_LETTERS)
