"""Text normalization for models that should ignore case, digits and punctuation."""

import re

_ASCII_LETTER_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else 32 for byte in range(256)
)
# Latin-1 symbols, general punctuation and symbols, CJK punctuation and brackets, and emoji.
_SYMBOL_RANGES = (
    (0x80, 0xBF),
    (0x2000, 0x2BFF),
    (0x3000, 0x3004),
    (0x3008, 0x3020),
    (0x1F000, 0x1FAFF),
)
_NON_ASCII_SYMBOL_PATTERN = re.compile(
    "[" + "".join(f"{chr(first)}-{chr(last)}" for first, last in _SYMBOL_RANGES) + "]"
)


def normalize_letters(text: str) -> bytes:
    """Return the text as lowercase UTF-8, with digits, symbols and whitespace replaced by spaces."""
    return (
        (text if text.isascii() else _NON_ASCII_SYMBOL_PATTERN.sub(" ", text))
        .lower()
        .encode()
        .translate(_ASCII_LETTER_TABLE)
    )
