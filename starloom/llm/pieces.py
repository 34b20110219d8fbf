"""Pre-tokenise text into the pieces that a byte-level vocabulary encodes separately.

Each Unicode version adds letters and digits, and the ``regex`` package tracks the latest one. Token ids must be stable
across upgrades, so splitting is pinned to Unicode 16.0, the version that tiktoken uses. Characters assigned in later
versions are treated as symbols.
"""

import re
import unicodedata

import regex

# The split pattern of the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters, followed by digits, that were added in Unicode 16.0. Python 3.13 ships with Unicode 15.1.
_ADDED_IN_UNICODE_16 = re.compile(
    "[\u1c89\u1c8a\ua7cb-\ua7cd\ua7da-\ua7dc\U000105c0-\U000105f3\U00010d4a-\U00010d65\U00010d6f-\U00010d85"
    "\U00010ec2-\U00010ec4\U00011380-\U00011389\U0001138b\U0001138e\U00011390-\U000113b5\U000113b7\U000113d1\U000113d3"
    "\U00011bc0-\U00011be0\U00013460-\U000143fa\U00016100-\U0001611d\U00016d40-\U00016d6c\U00018cff"
    "\U0001e5d0-\U0001e5ed\U0001e5f0"
    "\U00010d40-\U00010d49\U000116d0-\U000116e3\U00011bf0-\U00011bf9\U00016130-\U00016139\U00016d70-\U00016d79"
    "\U0001ccf0-\U0001ccf9\U0001e5f1-\U0001e5fa]"
)
# Every code point before the Greek block has long been assigned.
_BEYOND_LATIN = re.compile("[\u0370-\U0010ffff]")
_REPLACEMENT_CHAR = "\ufffd"


def pretokenise(text: str, pattern: regex.Pattern) -> list[str]:
    """Return all matches of ``pattern`` using Unicode 16.0 letters and digits. It must have no capture groups."""
    non_latin_chars = () if text.isascii() else set(_BEYOND_LATIN.findall(text))
    replacements = {
        ord(character): _REPLACEMENT_CHAR
        for character in non_latin_chars
        if _is_unassigned(character)
    }
    if not replacements:
        return pattern.findall(text, concurrent=False)
    return [
        text[slice(*match.span())]
        for match in pattern.finditer(text.translate(replacements))
    ]


def _is_unassigned(character: str) -> bool:
    return unicodedata.category(character) == "Cn" and not _ADDED_IN_UNICODE_16.match(
        character
    )
