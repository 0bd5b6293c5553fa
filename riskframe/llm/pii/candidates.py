"""Pattern matching and feature extraction for high-confidence and candidate PII spans.

Offsets are in code points, and end offsets are exclusive. Every pattern runs in linear time.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

HIGH_CONFIDENCE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*HIGH_CONFIDENCE_KINDS, "iban", "ssn", "secret")

# RE2 syntax. A text that does not match this prefilter cannot produce any span.
CANDIDATE_PREFILTER = r"[0-9@=:]|[\[(](at|AT)[\])]|[A-Za-z_-]{20}"

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_OBFUSCATED_DOMAIN = re.compile(
    r"[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(](?:dot|DOT)[\])] ?)[A-Za-z0-9-]++)++"
)
_DIGIT_RUN = re.compile(r"[+(0-9][0-9]*+(?:(?:\) ?| ?\(|[ ./-])[0-9]++)*+")
_DIGIT_GROUP = re.compile(r"[+(]?([0-9]++)")
_MAX_DIGIT_GROUPS = 7
_SSN = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}")
_LOOSE_PATTERNS = (
    (
        "ip",
        re.compile(
            r"(?<![\w:])((?:[0-9a-fA-F]{0,4}+:){2,7}[0-9a-fA-F]{1,4}+)(?![\w:])"
        ),
    ),
    (
        "iban",
        re.compile(r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b"),
    ),
    ("secret", re.compile(r"""[=:] ?["']?([^\s"',;=:]{6,}+)""")),
    ("secret", re.compile(r"(?<![\w-])([A-Za-z0-9_-]{20,}+)(?!\w)")),
)

# Keywords that indicate the kind of a following span, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "phone": "call phone tel mobile fax telefon handy téléphone portable teléfono móvil",
    "card": "card visa mastercard amex karte kreditkarte carte tarjeta",
    "ip": "ip host server client address adresse dirección",
    "iban": "iban account bank konto compte cuenta",
    "ssn": "ssn social security taxpayer",
    "secret": "password passwd pwd secret token key apikey bearer passwort passe contraseña clave",
    "harmless": "order invoice isbn version build commit checksum sha md id date time total price "
    "tracking serial page ref color name mode rechnung datum commande facture pedido fecha",
}
_CONTEXT_KEYWORD_SETS = [
    frozenset(words.split()) for words in CONTEXT_KEYWORDS.values()
]

# API key prefixes of well-known services.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")

_CONTEXT_CHARS = 40

# Format features, in order: SSN, North American phone number, date, amount, hash and word.
_FORMATS = [
    re.compile(pattern)
    for pattern in (
        _SSN,
        r"(\+[0-9]{1,3}[ .-])?(\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
        r"((19|20)[0-9]{2}[./-][0-9]{2}[./-][0-9]{2}|[0-9]{2}[./-][0-9]{2}[./-](19|20)[0-9]{2}).*",
        r"[0-9]{1,3}([ .][0-9]{3})+",
        r"[0-9a-fA-F-]+",
        r"[A-Z]?[a-z]+",
    )
]


class Span(NamedTuple):
    """A character range labelled with a PII kind."""

    kind: str
    start: int
    end: int

    def sort_key(self) -> tuple[int, int, int]:
        """Return a key that sorts by kind in ``KINDS`` order, then by position."""
        return KINDS.index(self.kind), self.start, self.end


def find_high_confidence_spans(text: str) -> list[Span]:
    """Find well-formed emails, IPv4 addresses, card numbers and international phone numbers.

    Matches are leftmost and non-overlapping within each kind. A match that fails validation is
    dropped, and its substrings are not retried.
    """
    spans, min_start = [], 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            spans.append(Span("email", start, domain.end()))
        min_start = domain.end() if start < domain.start() else domain.start()
    rules = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in rules:
        spans += [
            Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
        ]
    return spans


def find_candidate_spans(text: str, high_confidence_spans: list[Span]) -> list[Span]:
    """Find possible PII that is not fully covered by ``high_confidence_spans``.

    Candidates may overlap, and most are false positives.
    """
    covered = bytearray(len(text))
    for _, start, end in high_confidence_spans:
        covered[start:end] = b"\x01" * (end - start)
    loose_spans = (
        Span(kind, *m.span(1)) for kind, p in _LOOSE_PATTERNS for m in p.finditer(text)
    )
    candidates = {
        *_find_obfuscated_emails(text),
        *_find_digit_sequences(text),
        *loose_spans,
    }
    return sorted(
        span for span in candidates if covered.find(0, span.start, span.end) >= 0
    )


def features(text: str, span: Span) -> list[float]:
    """Extract features from a span's format and surrounding context."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    digits = _extract_digits(value)
    group_lengths = [len(group) for group in re.findall("[0-9]+", value)] or [0]
    preceding_words = re.findall(r"[^\W\d_]+", before.lower())
    return [
        *(span.kind == kind for kind in KINDS),
        *(bool(pattern.fullmatch(value)) for pattern in _FORMATS),
        *(value.count(character) for character in " -./:(_"),
        len(value),
        len(digits),
        len(group_lengths),
        max(group_lengths),
        min(group_lengths),
        group_lengths[-1],
        len(set(value)) / len(value),
        sum(map(str.isupper, value)) / len(value),
        sum(map(str.islower, value)) / len(value),
        sum(map(value.lower().count, "aeiou")) / len(value),
        value.startswith("+"),
        value.lstrip("(").startswith("0"),
        value.startswith(KEY_PREFIXES),
        value.count("(") == value.count(")"),
        "::" in value,
        _is_card(value),
        span.kind == "iban" and iban_remainder(value) == 1,
        *(
            not keywords.isdisjoint(preceding_words[-1:])
            for keywords in _CONTEXT_KEYWORD_SETS
        ),
        *(
            not keywords.isdisjoint(preceding_words[-4:])
            for keywords in _CONTEXT_KEYWORD_SETS
        ),
        before[-1:].isalnum() or before.endswith(("#", "$", "€", "/", "-", "_")),
        after[:1].isalnum() or after.startswith(("%", "/", "_", ":", " €")),
        before.rstrip(" ./-()")[-1:].isdigit(),
        len(re.match(r"(?:[ ./()-]{1,2}([0-9]+))?", after)[1] or ""),
        before.rstrip("\"' ").endswith("="),
        sum(map(str.isupper, before + after)) / (2 * _CONTEXT_CHARS),
    ]


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    return (
        13 <= len(digits := _extract_digits(value)) <= 19
        and luhn_remainder(digits) == 0
    )


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _find_obfuscated_emails(text: str) -> Iterator[Span]:
    min_start = 0
    for domain in _OBFUSCATED_DOMAIN.finditer(text):
        before = text[min_start : domain.start()].removesuffix(" ")
        yield Span("email", min_start + len(before.rstrip(_LOCAL_PART)), domain.end())
        min_start = domain.end()


def _find_digit_sequences(text: str) -> Iterator[Span]:
    """Yield candidates from windows of consecutive digit groups, to separate adjacent numbers."""
    for run in _DIGIT_RUN.finditer(text):
        groups = (
            list(_DIGIT_GROUP.finditer(text, *run.span())) if len(run[0]) >= 7 else []
        )
        for i, first_group in enumerate(groups):
            n_digits = 0
            for group in groups[i : i + _MAX_DIGIT_GROUPS]:
                n_digits += len(group[1])
                bounds = first_group.start(), group.end()
                if _SSN.fullmatch(text, *bounds):
                    yield Span("ssn", *bounds)
                elif 7 <= n_digits <= 15:
                    yield Span("phone", *bounds)
                if 13 <= n_digits <= 19:
                    yield Span("card", *bounds)
