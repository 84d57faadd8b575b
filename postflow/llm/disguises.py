"""Deobfuscate identifiers in text while tracking offsets into the original.

Each transducer rewrites matching spans and records its edits. A span of the output is mapped back
to the original text by walking through the transducers' edits in reverse order.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

# Letters and symbols that look like ASCII but are not mapped to it by NFKC normalisation.
HOMOGLYPHS_BY_SCRIPT = {
    "Cyrillic": ("АВЕКМНОРСТУХЅІЈаеорсухѕіјһԁԛԝ", "ABEKMHOPCTYXSIJaeopcyxsijhdqw"),
    "Greek": ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορυ", "ABEZHIKMNOPTYXaikvopu"),
    "Latin": ("ıɑɡ", "iag"),
    "signs": ("‐‒–−。", "----."),
}

# The names of the digits from 0 to 9.
DIGIT_NAMES = {
    "en": "zero one two three four five six seven eight nine",
    "de": "null eins zwei drei vier fünf sechs sieben acht neun",
    "es": "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "fr": "zéro un deux trois quatre cinq six sept huit neuf",
}
AT_NAMES = "at|arroba|arobase"
DOT_NAMES = "dot|punkt|punto|point"

_INVISIBLE = (
    "[\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}-\N{RIGHT-TO-LEFT MARK}"
    "\N{LEFT-TO-RIGHT EMBEDDING}-\N{RIGHT-TO-LEFT OVERRIDE}\N{WORD JOINER}-\N{INVISIBLE PLUS}"
    "\N{VARIATION SELECTOR-1}-\N{VARIATION SELECTOR-16}\N{ZERO WIDTH NO-BREAK SPACE}]"
)
_LIGATURE = "[\N{LATIN SMALL LIGATURE FF}-\N{LATIN SMALL LIGATURE ST}]"
_UNUSUAL_CHAR = r"[^\x00-\x7f\xc0-\xff]"
_HOMOGLYPH_TO_ASCII = {
    glyph: ascii_char
    for pair in HOMOGLYPHS_BY_SCRIPT.values()
    for glyph, ascii_char in zip(*pair, strict=True)
}
_DIGIT_BY_NAME = {
    name: str(digit)
    for names in DIGIT_NAMES.values()
    for digit, name in enumerate(names.split())
}
_ANY_DIGIT = f"(?:{'|'.join(_DIGIT_BY_NAME)})"

# Case-insensitive prefilter that matches every line with a plain or obfuscated identifier.
PII_CANDIDATE_PATTERN = (
    rf"[0-9@]|{_UNUSUAL_CHAR}|\.[\pL_)\]}}>-]|[\s(\[{{<]\.|\b(?:{DOT_NAMES})\b"
    rf"|\b{_ANY_DIGIT}\W+{_ANY_DIGIT}\b"
)


class Edit(NamedTuple):
    """Maps the output span from ``start`` to ``end`` to the source span it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer:
    """Replaces each case-insensitive regex match, or only its capture group if it has one."""

    def __init__(self, pattern: str, output: str | Callable[[str], str]):
        self._pattern = re.compile(pattern, re.IGNORECASE)
        self._output = output

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the length-changing edits."""
        parts, edits, cursor, shift = [], [], 0, 0
        for match in self._pattern.finditer(text):
            start, end = match.span(match.lastindex or 0)
            replacement = (
                self._output(text[start:end])
                if callable(self._output)
                else self._output
            )
            parts += text[cursor:start], replacement
            if len(replacement) != end - start:
                edits.append(
                    Edit(start + shift, start + shift + len(replacement), start, end)
                )
                shift += len(replacement) - (end - start)
            cursor = end
        return "".join(parts) + text[cursor:], edits


@dataclass(frozen=True)
class DeobfuscatedText:
    """Deobfuscated text and the edits made by each transducer."""

    text: str
    history: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span back to the original text. The span must not be empty."""
        for edits in reversed(self.history):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def _get_source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the span of a transducer's input that produced the character at ``position``."""
    index = bisect_right(edits, position, key=lambda edit: edit.start)
    if index:
        edit = edits[index - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1


class _HomoglyphTable(dict):
    """A lazily populated translation table from homoglyphs to their ASCII equivalents."""

    def __missing__(self, code_point: int) -> str:
        folded = unicodedata.normalize("NFKC", chr(code_point))
        if len(folded) == 1:
            folded = str(
                unicodedata.digit(folded, _HOMOGLYPH_TO_ASCII.get(folded, folded))
            )
        self[code_point] = (
            folded if len(folded) == 1 and folded.isascii() else chr(code_point)
        )
        return self[code_point]


def _word_to_digit(spelled: str) -> str:
    return _DIGIT_BY_NAME.get(spelled.rstrip(" ,-").lower(), spelled)


def _bracketed_pattern(names: str) -> str:
    return rf" ?[(\[{{<] ?(?:{names}) ?[)\]}}>] ?"


_HOMOGLYPH_TABLE = _HomoglyphTable()
_ENGLISH_DIGIT = f"(?:{DIGIT_NAMES['en'].replace(' ', '|')})"
_AFTER_DIGIT = "|".join(
    rf"(?<=\b{name}[ -])|(?<=\b{name}, )" for name in _DIGIT_BY_NAME
)
_DOT = rf"(?:{_bracketed_pattern(DOT_NAMES + '|[.]')}| (?:dot|punkt|punto|\.) |-dot-)"
_DOMAIN_LABEL = "[a-z0-9-]{1,63}"

TRANSDUCERS = (
    Transducer(f"{_INVISIBLE}+", ""),
    Transducer(_LIGATURE, lambda ligature: unicodedata.normalize("NFKC", ligature)),
    Transducer(f"{_UNUSUAL_CHAR}+", lambda chars: chars.translate(_HOMOGLYPH_TABLE)),
    # Convert and join spelled-out digits. Skip isolated non-English ones, which may be articles.
    Transducer(
        rf"\b(?={_ANY_DIGIT}\b)"
        rf"(?:\w++(?:,? |-)(?={_ANY_DIGIT}\b)|{_ENGLISH_DIGIT}\b|(?:{_AFTER_DIGIT})\w+)",
        _word_to_digit,
    ),
    Transducer(r"\bplus (?=[0-9])", "+"),
    # Treat a bare "at" as prose unless the domain is also obfuscated or the preceding token looks
    # like an email local part.
    Transducer(
        rf"{_bracketed_pattern(AT_NAMES + '|@')}| @ "
        rf"|[ -](?:{AT_NAMES})[ -](?!the |an? |this |that )(?=(?:{_DOMAIN_LABEL}\.){{0,8}}{_DOMAIN_LABEL}{_DOT})"
        rf"|(?<![\w.])[^\W\d_]++(?:[._]\w|[0-9])[\w.]*+(?<!\.)( at )(?={_DOMAIN_LABEL}\.\w)"
        rf"|(?-i:(?<=[a-z0-9]) AT (?=[a-z0-9]))",
        "@",
    ),
    Transducer(rf"(?<=\w){_DOT}(?=\w)", "."),
    # Accented letters would truncate an address match. Any ASCII letter works as a placeholder.
    Transducer("(?-i:[À-ÖØ-öø-ɏ])", "x"),
    # Separate adjacent numbers so they are not parsed as a single overlong number.
    Transducer(
        r" (?<=[0-9]{13} )| (?<=[0-9] )(?=[0-9]{13}|(?:[0-9]{1,3}\.){3}[0-9])"
        r"|(?:\.[0-9]{1,3}){3}( )(?=[0-9])",
        "\n",
    ),
)


def deobfuscate(text: str) -> DeobfuscatedText:
    history = []
    for transducer in TRANSDUCERS:
        text, edits = transducer.apply(text)
        history.append(edits)
    return DeobfuscatedText(text, history)
