"""Unicode handling that matches the reference tokenizer libraries where Python and `regex` differ from them.

Those libraries use Unicode 16 for letter and number classes, Unicode 17 for lowercasing and Unicode 9 for NFC
normalization. Classifying a character differently here would produce different tokens.
"""

import re
import unicodedata
from collections.abc import Sequence

import regex

# Letters and numbers added after Unicode 16.
_NEW_ALPHANUMERICS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
# Combining marks added after Unicode 9 that Python would reorder or compose.
_NEW_MARKS = """
    07FD 0898-089F 08CA-08D3 09FE 0C3C 0D3B-0D3C 0EBA 1715 1ABF-1ACE 1DF6-1DFA A82C 10D24-10D27 10EAB-10EAC
    10EFD-10EFF 10F46-10F50 10F82-10F85 11070 1133B 1145E 11839-1183A 11930 1193D-1193E 11943 119E0 11A34 11A47 11A99
    11D42 11D44-11D45 11D97 11F41-11F42 16FF0-16FF1 1E08F 1E130-1E136 1E2AE 1E2EC-1E2EF 1E4EC-1E4EF
"""
# Lowercase mappings for the uppercase letters added in Unicode 16 and 17.
_NEW_CAPITALS = {
    0x1C89: 0x1C8A,
    0xA7CB: 0x0264,
    **{upper: upper + 1 for upper in (0xA7CC, 0xA7CE, 0xA7D2, 0xA7D4, 0xA7DA)},
    0xA7DC: 0x019B,
    **{upper: upper + 32 for upper in range(0x10D50, 0x10D66)},
    **{upper: upper + 27 for upper in range(0x16EA0, 0x16EB9)},
}


def _compile_char_class(code_points: str) -> re.Pattern:
    """Compile a pattern matching one character in the given ascending code point ranges.

    Common letters fall below all the ranges, so the initial bounds check rejects them early.
    """
    ranges = [
        re.sub(r"\w+", lambda match: chr(int(match[0], 16)), part)
        for part in code_points.split()
    ]
    return re.compile(f"([{ranges[0][0]}-{ranges[-1][-1]}])(?<=[{''.join(ranges)}])")


_NEW_ALPHANUMERIC = _compile_char_class(_NEW_ALPHANUMERICS)
_NEW_MARK = _compile_char_class(_NEW_MARKS)
_NEW_CAPITAL = _compile_char_class(" ".join(map(hex, _NEW_CAPITALS)))


def pretokenize(texts: Sequence[str], pattern: "regex.Pattern") -> list[list[str]]:
    """Return the matches of `pattern` in each text. Characters newer than Unicode 16 count as non-alphanumeric."""
    if not _NEW_ALPHANUMERIC.search("".join(texts)):
        return list(map(pattern.findall, texts))
    return [
        [
            text[match.start() : match.end()]
            for match in pattern.finditer(_NEW_ALPHANUMERIC.sub("�", text))
        ]
        for text in texts
    ]


def normalize_and_lowercase(text: str) -> str:
    """Normalize `text` to NFC and lowercase it per character, without applying the Greek final sigma rule."""
    normalized = "".join(
        unicodedata.normalize("NFC", part) for part in _NEW_MARK.split(text)
    )
    return _NEW_CAPITAL.sub(
        lambda match: match[0].translate(_NEW_CAPITALS),
        normalized.replace("Σ", "σ").lower(),
    )
