"""Pre-tokenization for byte-level BPE: split text into independently encoded pieces, exactly as tiktoken does."""

import sys

import regex
import tiktoken

from matchlake.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


class PreTokeniser:
    """Split text into pre-tokens using a regex pattern.

    The `regex` package may support a newer Unicode version than tiktoken. Letters and digits that only `regex`
    recognizes are matched as symbols, to stay consistent with tiktoken.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._newer = _find_newer_unicode_chars()

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the (start, end) offsets of each pre-token."""
        if self._has_newer(text):
            text = "".join(
                "\ufffd" if character in self._newer else character
                for character in text
            )
        return [match.span() for match in self._pattern.finditer(text)]

    def pieces(self, text: str, look_ahead: int = 0) -> list[str]:
        """Return the pre-tokens that start before the last `look_ahead` characters of the text."""
        if look_ahead or self._pattern.groups or self._has_newer(text):
            return [
                text[start:end]
                for start, end in self.spans(text)
                if start < len(text) - look_ahead
            ]
        return self._pattern.findall(text)

    def _has_newer(self, text: str) -> bool:
        return not (text.isascii() or self._newer.isdisjoint(text))


def _find_newer_unicode_chars() -> frozenset[str]:
    alphanumeric = r"[\p{L}\p{N}]"
    regex_chars = "".join(
        regex.findall(alphanumeric, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "alphanumeric",
        pat_str=alphanumeric,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    return frozenset(regex_chars).difference(
        encoding.decode(encoding.encode_ordinary(regex_chars))
    )
