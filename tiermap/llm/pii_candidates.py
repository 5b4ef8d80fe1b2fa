"""Extract candidate PII spans and label them with three weak labelers.

The *regex* labeler validates a span's format and any checksum. The *gazetteer* labeler checks its parts against lookup
lists. The *context* labeler looks for cue words just before it. Each votes YES or NO, or abstains.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from ipaddress import IPv6Address
from string import ascii_letters, digits
from typing import NamedTuple

from tiermap.llm.label_model import ABSTAIN, NO, YES

KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "secret", "address", "name")
LABELERS = ("regex", "gazetteer", "context")

_CONTEXT_CHARS, _CONTEXT_WORDS = 40, 3


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given and family names in English, German, French and Spanish.
_GIVEN_NAMES = _words(
    """alice ana anna antonio barbara carlos carmen charles claire daniel david elizabeth emily emma françois hans
    isabel james jane javier jean jennifer john josé juan julia klaus laura linda lucía manuel maria maría marie mary
    michael nathalie patricia paul peter petra pierre richard robert sabine sarah sophie stefan susan thomas william"""
)
_FAMILY_NAMES = _words(
    """becker bernard brown davis doe dubois dupont durand fernández fischer garcia garcía gonzález johnson jones lópez
    martin martínez meyer miller moreau müller pérez rodríguez schmidt schneider smith taylor wagner weber williams"""
)

# Cue words that indicate each PII kind. Negative cues indicate a non-PII number or identifier.
_CUES = {
    "email": _words("email mail mailto contact write courriel correo"),
    "ip": _words("ip ipv host client server address adresse dirección login"),
    "card": _words(
        "card credit debit visa mastercard amex karte kreditkarte carte tarjeta"
    ),
    "phone": _words(
        "phone tel telephone call mobile cell fax telefon téléphone teléfono"
    ),
    "iban": _words("iban account bank konto compte cuenta"),
    "ssn": _words("ssn social security"),
    "secret": _words(
        "token secret key apikey password passwd pwd bearer passwort contraseña"
    ),
    "address": _words("address lives live living resides ship deliver"),
    "name": _words(
        "mr mrs ms dr prof dear name named signed herr frau monsieur madame señor señora"
    ),
}
_NEGATIVE_CUES = _words(
    "version release order invoice isbn sku serial tracking commit checksum sha hash section"
)

# Patterns for email providers, card issuer prefixes, North American dialling rules, IBAN country codes, access key
# prefixes, street suffixes and non-public IP ranges, which do not identify an individual.
_MAIL_PROVIDER = re.compile(r"(?i)mail|outlook|yahoo|icloud|proton|gmx")
_CARD_ISSUER = re.compile(r"4|5[1-5]|2[2-7]|3[47]|6011|65")
_DIALLING_PLAN = re.compile(r"\+|\(?[2-9]")
_IBAN_COUNTRY = re.compile(r"AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE")
_KEY_PREFIX = re.compile(r"AKIA|ASIA|AIza|gh[pousr]_|glpat-|sk[-_]|xox[abpr]-|eyJ")
_STREET_TYPE = "(?:Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Drive|Court)"
_NON_PUBLIC_IP = re.compile(r"(?:0|10|127|192\.168|255)\.|(?i:fe80)")

_LOCAL_PART = ascii_letters + digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LETTERS = re.compile(r"[^\W\d_]+")
_SHAPES = str.maketrans(ascii_letters + digits, "a" * 26 + "A" * 26 + "9" * 10)


class Candidate(NamedTuple):
    """A candidate span with code point offsets and labeler votes. `is_base` marks PII confirmed by a strict pattern."""

    kind: str
    start: int
    end: int
    is_base: bool
    votes: tuple[int, int, int]


def _extract_digits(span: str) -> str:
    return re.sub("[^0-9]", "", span)


def _is_card_number(span: str) -> bool:
    """Return whether the span has 13 to 19 digits and passes the Luhn check."""
    number = _extract_digits(span)
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (
        13 <= len(number) <= 19
        and (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0
    )


def _is_ipv4(span: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in span.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(span: str) -> bool:
    try:
        IPv6Address(span)
    except ValueError:
        return False
    return True


def _is_iban(span: str) -> bool:
    compact = span.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _looks_random(span: str) -> bool:
    return (
        len(re.findall("[0-9][A-Za-z]|[A-Za-z][0-9]", span)) >= min(4, len(span) // 8)
        and len(set(span)) >= 6
    )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield the leftmost non-overlapping email spans. Anchoring on each @ keeps the scan linear on long words."""
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _make_span_finder(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    """Return a function that yields the span of each match, or of its capture group if the pattern has one."""
    compiled = re.compile(pattern)
    return lambda text: (
        match.span(compiled.groups) for match in compiled.finditer(text)
    )


@dataclass(frozen=True)
class _PiiRecognizer:
    """Recognizer for one format of a PII kind. As a prefilter, texts containing none of the `hints` are skipped.

    The regex labeler votes using `is_valid` and abstains if it is None. If `is_base` is set, valid spans are always
    reported as PII.
    """

    kind: str
    hints: tuple[str, ...]
    find: Callable[[str], Iterator[tuple[int, int]]]
    is_valid: Callable[[str], object] | None = None
    is_base: bool = False


_DIGITS = tuple(digits)
_CAPITAL = "[A-ZÀ-ÖØ-Þ]"
_SMALL = "[a-zß-öø-ÿ]"
_SPELLED_AT = r" ?[\[(]at[\])] ?"
_SPELLED_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"

# To avoid quadratic backtracking, quantifiers are possessive and matches start only at the beginning of a run.
_RECOGNIZERS = (
    _PiiRecognizer("email", ("@",), _find_emails, bool, is_base=True),
    _PiiRecognizer(
        "ip",
        _DIGITS,
        _make_span_finder(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4,
        is_base=True,
    ),
    _PiiRecognizer(
        "card",
        _DIGITS,
        _make_span_finder(r"[0-9](?:[ -]?[0-9])++"),
        _is_card_number,
        is_base=True,
    ),
    _PiiRecognizer(
        "phone",
        ("+",),
        _make_span_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda span: 9 <= len(_extract_digits(span)) <= 15,
        True,
    ),
    _PiiRecognizer(
        "email",
        ("at]", "at)"),
        _make_span_finder(
            rf"(?<![\w.+-])[\w.+-]++{_SPELLED_AT}\w++(?:{_SPELLED_DOT}\w++)++"
        ),
        bool,
    ),
    _PiiRecognizer(
        "ip",
        (":",),
        _make_span_finder(
            r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}+){2,7}(?![\w:])"
        ),
        _is_ipv6,
    ),
    _PiiRecognizer(
        "phone",
        _DIGITS,
        _make_span_finder(
            r"(?a)[(0-9](?<![\w.-].)\d{2,3}(?:\) ?|[ .-])\d{3}[ .-]\d{4}(?![\w-])"
        ),
        bool,
    ),
    _PiiRecognizer(
        "iban",
        _DIGITS,
        _make_span_finder(
            r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"
        ),
        _is_iban,
    ),
    _PiiRecognizer(
        "ssn",
        ("-",),
        _make_span_finder(
            r"[0-8](?<![\w-].)[0-9]{2}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])"
        ),
        bool,
    ),
    _PiiRecognizer(
        "secret",
        _DIGITS,
        _make_span_finder(r"(?a)(?<![\w-])(?=[\w-]{20})[A-Za-z_-]*+[0-9][\w-]*+"),
        _looks_random,
    ),
    _PiiRecognizer(
        "secret",
        ("=", ":"),
        _make_span_finder(r"""[=:] ?["']([^\s"']{6,}+)["']"""),
        _looks_random,
    ),
    _PiiRecognizer(
        "address",
        _DIGITS,
        _make_span_finder(
            rf"[0-9](?<!\w.)[0-9]{{0,4}} (?:[A-Z][a-z]++ ){{1,3}}{_STREET_TYPE}\b"
        ),
        bool,
    ),
    _PiiRecognizer(
        "name",
        (" ",),
        _make_span_finder(
            rf"{_CAPITAL}(?<!\w.){_SMALL}++(?: {_CAPITAL}{_SMALL}++){{1,2}}\b"
        ),
    ),
)


def _gazetteer_vote(kind: str, span: str) -> int:
    if kind == "name":
        *given_names, family_name = span.lower().split()
        return (
            YES
            if _GIVEN_NAMES.intersection(given_names) or family_name in _FAMILY_NAMES
            else ABSTAIN
        )
    if kind == "ip":
        return NO if _NON_PUBLIC_IP.match(span) else ABSTAIN
    if kind == "email":
        return YES if _MAIL_PROVIDER.search(span) else ABSTAIN
    prefixes = {
        "card": _CARD_ISSUER,
        "phone": _DIALLING_PLAN,
        "iban": _IBAN_COUNTRY,
        "secret": _KEY_PREFIX,
    }
    return YES if kind in prefixes and prefixes[kind].match(span) else ABSTAIN


def _words_before(text: str, start: int) -> list[str]:
    return _LETTERS.findall(text[max(start - _CONTEXT_CHARS, 0) : start].lower())[
        -_CONTEXT_WORDS:
    ]


def _context_vote(kind: str, prev_words: list[str]) -> int:
    """Vote based on the nearest preceding cue word, or abstain if there is none."""
    votes = (
        YES if word in _CUES[kind] else NO if word in _NEGATIVE_CUES else ABSTAIN
        for word in reversed(prev_words)
    )
    return next((vote for vote in votes if vote != ABSTAIN), ABSTAIN)


def candidates(text: str) -> Iterator[Candidate]:
    """Yield all candidate spans in the full text. Candidates from different recognizers may overlap."""
    has_hint = {
        hints: any(hint in text for hint in hints)
        for hints in {recognizer.hints for recognizer in _RECOGNIZERS}
    }
    for recognizer in _RECOGNIZERS:
        for start, end in recognizer.find(text) if has_hint[recognizer.hints] else ():
            span = text[start:end]
            if recognizer.kind == "card" and not 13 <= len(_extract_digits(span)) <= 19:
                continue
            regex_vote = (
                ABSTAIN
                if recognizer.is_valid is None
                else YES if recognizer.is_valid(span) else NO
            )
            votes = (
                regex_vote,
                _gazetteer_vote(recognizer.kind, span),
                _context_vote(recognizer.kind, _words_before(text, start)),
            )
            yield Candidate(
                recognizer.kind,
                start,
                end,
                recognizer.is_base and regex_vote == YES,
                votes,
            )


def extract_span_features(text: str, candidate: Candidate) -> list[str]:
    """Return the span's classifier features: labeler votes, shape, first and last words, and adjacent words."""
    kind, start, end, _, votes = candidate
    span = text[start:end]
    span_words = _LETTERS.findall(span.lower())
    next_words = _LETTERS.findall(text[end : end + _CONTEXT_CHARS].lower())
    shape = re.sub(r"([aA])\1+", r"\1", span.translate(_SHAPES))
    features = [
        f"votes={votes}",
        *(f"{labeler}={vote}" for labeler, vote in zip(LABELERS, votes)),
        f"shape={shape}",
        f"first={span_words[:1]}",
        f"last={span_words[-1:]}",
        f"before={_words_before(text, start)[-1:]}",
        f"after={next_words[:1]}",
    ]
    return [f"{kind}:{feature}" for feature in features]
