"""Detect PII and secrets in a text using regular expressions, checksums and name lists."""

import ipaddress
import re
from collections.abc import Iterator
from contextlib import suppress
from datetime import date
from itertools import chain
from typing import NamedTuple

import regex

from zonewatt.llm.names import GENDER_BY_NAME, INTRODUCTION_PHRASES, TITLES
from zonewatt.llm.streets import STREET_ADDRESS, STREET_WORD, extract_identifying_parts


class Entity(NamedTuple):
    """A mention at `text[start:end]`. All surface forms of an entity share the same `kind` and canonical `value`."""

    start: int
    end: int
    kind: str
    value: str


# Access token prefixes of widely used services.
TOKEN_PREFIX = r"(?:AKIA|ASIA|gh[pousr]_|sk[_-](?:live_|test_)?|xox[abp]-)"
JWT_PREFIX = "eyJ"
# Each pattern's only capture group is the span to replace. Country codes and token prefixes are not PII and are kept.
PATTERNS = (
    ("email", r"(\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})"),
    (
        "secret",
        r"""\w{0,40}?(?i:token|secret|passw(?:or)?d|(?:api|access)[_-]?key)["']? ?[=:] ?["']([^\s"']{6,})""",
    ),
    (
        "secret",
        r"\w{0,40}?(?i:token|secret|passw(?:or)?d|(?:api|access)[_-]?key) ?[=:] ?(?=\S{0,40}\d)([\w+/-]{8,})",
    ),
    ("secret", TOKEN_PREFIX + r"(?=\S{0,40}[\dA-Z])([A-Za-z0-9-]{16,})"),
    ("secret", rf"(?<!-){JWT_PREFIX}([\w-]{{8,}}+\.[\w-]{{8,}}+\.[\w-]{{8,}})"),
    ("secret", r"(?=\d*[a-fA-F])(?=[a-fA-F]*\d)([0-9a-fA-F]{32,})(?!\w)"),
    (
        "iban",
        r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9][A-Z0-9]{0,2})?)(?!\w)",
    ),
    (
        "card",
        r"(?<!\d\.)(\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19})(?!\w|\.\d)",
    ),
    ("ssn", r"(\d{3}-\d{2}-\d{4})(?!\w|-\d)"),
    ("ipv4", r"(?<!\d\.)(?<![Vv]ersion )((?:[0-9]{1,3}\.){3}[0-9]{1,3})(?!\w|\.\d)"),
    ("ipv6", r"(?<!:)([0-9a-fA-F]{1,4}(?:::?[0-9a-fA-F]{1,4}){2,7})(?![\w:])"),
    (
        "phone",
        r"(?:\+?1[ .-]?)?((?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4})(?!\w)",
    ),
    (
        "phone",
        r"\+(?:\d{1,3}[ .-]|[17]|\d\d)((?:\(\d{1,4}\))?(?:[ .-]?\d){7,12})(?!\w)",
    ),
    ("phone", r"0(\d(?:[ .]\d\d){4}|\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4})(?!\w)"),
)
# Loopback, unspecified, broadcast and netmask addresses do not identify anyone.
NON_IDENTIFYING_IP = r"127\.0\.0\.1|0\.0\.0\.0|255\.255\.255\.\d+"
# A date only counts as a birth date when it follows one of these phrases.
BIRTH_PHRASES = (
    "born",
    "born on",
    "date of birth",
    "dob",
    "geboren am",
    "né le",
    "née le",
    "nacido el",
    "nacida el",
)

# The lookahead for a digit or symbol avoids running the full patterns on ordinary words.
_CANDIDATE_START = (
    rf"(?<!\w)(?=[^\s\d@:=]{{0,64}}+(?:[\d@:=]| [=:])|{TOKEN_PREFIX}|{JWT_PREFIX})"
)
_ANY_PATTERN = re.compile(
    f"{_CANDIDATE_START}(?:{'|'.join(pattern for _, pattern in PATTERNS)})"
)
_PRIVATE_KEY = re.compile(
    r"BEGIN [A-Z ]{0,12}PRIVATE KEY-----([A-Za-z0-9+/=\s]{16,}+)-----END"
)
_DATE = re.compile(
    r"(?=\d)(?:(?:19|20)\d\d-\d\d-\d\d|\d\d?[./]\d\d?[./](?:19|20)\d\d)(?!\w)", re.ASCII
)
_BIRTH_CUE = regex.compile(rf"(?i)(?<=\b(?:{'|'.join(BIRTH_PHRASES)}):? )")
_GENDER_OF_TITLE = {
    variant: gender
    for gender, titles in TITLES.items()
    for title in titles.split()
    for variant in (title, title.rstrip("."))
}
_TITLE = "|".join(map(re.escape, _GENDER_OF_TITLE))
_GIVEN = "|".join(
    variant for name in GENDER_BY_NAME for variant in (name.title(), name.upper())
)
_INTRODUCTION = "|".join(
    case(phrase)
    for phrase in INTRODUCTION_PHRASES
    for case in (str, str.lower, str.title, str.upper)
)
_CAPITALISED = r"\p{Lu}(?:['’]\p{Lu})?\p{L}{1,40}(?:-\p{Lu}\p{L}{1,40})?(?!\w)"
_CASELESS = r"[\p{Lo}\p{M}]{3,20}(?!\w)"
_PERSON = regex.compile(
    rf"(?<!\w)(?:(?=\p{{Lu}})(?:({_TITLE})|({_GIVEN})(?: \p{{Lu}}\.)?)|{_INTRODUCTION})(?: ({_CAPITALISED})){{1,3}}"
)
# Caseless scripts have no capitals to mark a name, so require both a title and a known given name.
_CASELESS_PERSON = regex.compile(
    rf"(?<!\w)(?=\p{{Lo}})({_TITLE}) ({_GIVEN})(?!\w)(?: ({_CASELESS}))?"
)
_TWO_WORD_NAME = regex.compile(
    rf"""(?<![\w'’-])({_CAPITALISED}) ({_CAPITALISED})("? <[^\s<>@]{{1,64}}@)?"""
)
_NAME_WORD = regex.compile(rf"(?<!\w)(?:{_CAPITALISED}|{_CASELESS})")
_NAME_CUE = re.compile(rf"(?:{_TITLE}|{_GIVEN}|{_INTRODUCTION}) ")

# RE2 pattern for prefiltering whole batches: a text that does not match contains no entities.
PREFILTER_PATTERN = (
    rf"""\p{{Nd}}|@|[=:] ?["']|{TOKEN_PREFIX}|{JWT_PREFIX}|PRIVATE KEY"""
    rf"|(?:{_TITLE}|{_GIVEN}|{_INTRODUCTION}) \p{{Lu}}|(?:{_TITLE}) (?:{_GIVEN})"
)


def find_entities(text: str) -> list[Entity]:
    """Return the entity mentions in `text` in order, resolving overlaps by earliest start, then longest span."""
    candidates = [
        *_find_pattern_entities(text),
        *_find_private_keys(text),
        *_find_birth_dates(text),
        *_find_street_addresses(text),
    ]
    candidates += _find_name_mentions(
        text, emails=[entity.value for entity in candidates if entity.kind == "email"]
    )
    entities = []
    for entity in sorted(candidates, key=lambda entity: (entity.start, -entity.end)):
        if not entities or entity.start >= entities[-1].end:
            entities.append(entity)
    return entities


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a card number with a valid check digit."""
    return (
        sum(
            sum(divmod(int(digit) << pos % 2, 10))
            for pos, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 when the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def infer_date_order(date_str: str) -> tuple[str, str, str]:
    """Infer the field order of a date string. Slash-separated dates are read month first where possible."""
    if "-" in date_str:
        return "year", "month", "day"
    is_month_first = "/" in date_str[:3] and int(date_str.partition("/")[0]) <= 12
    return ("month", "day", "year") if is_month_first else ("day", "month", "year")


def _find_pattern_entities(text: str) -> Iterator[Entity]:
    for match in _ANY_PATTERN.finditer(text):
        kind = PATTERNS[match.lastindex - 1][0]
        if value := _canonicalize(kind, match[match.lastindex]):
            yield Entity(*match.span(match.lastindex), kind, value)


def _canonicalize(kind: str, mention: str) -> str | None:
    """Return the canonical value of a mention, or None if it fails validation for its kind."""
    digits = "".join(
        str(int(character)) for character in mention if character.isdecimal()
    )
    match kind:
        case "email":
            return mention.lower()
        case "secret":
            return mention
        case "iban":
            return (
                compact
                if iban_remainder(compact := mention.replace(" ", "")) == 1
                else None
            )
        case "card":
            # Accept any 16-digit number without a Luhn check, so mistyped card numbers are still detected.
            return (
                digits
                if len(digits) == 16
                or (digits[0] in "3456" and not luhn_remainder(digits))
                else None
            )
        case "ipv4":
            octets = [int(octet) for octet in mention.split(".")]
            return (
                None
                if max(octets) > 255 or re.fullmatch(NON_IDENTIFYING_IP, mention)
                else ".".join(map(str, octets))
            )
        case "ipv6":
            try:
                return str(ipaddress.IPv6Address(mention)) if digits else None
            except ValueError:
                return None
    return digits


def _find_private_keys(text: str) -> Iterator[Entity]:
    return (
        Entity(*match.span(1), "secret", match[1])
        for match in _PRIVATE_KEY.finditer(text)
    )


def _find_birth_dates(text: str) -> Iterator[Entity]:
    for match in _DATE.finditer(text):
        if _BIRTH_CUE.match(text, match.start()):
            fields = dict(
                zip(infer_date_order(match[0]), map(int, re.findall(r"\d+", match[0])))
            )
            with suppress(ValueError):
                yield Entity(*match.span(), "birth_date", date(**fields).isoformat())


def _find_street_addresses(text: str) -> Iterator[Entity]:
    for match in STREET_ADDRESS.finditer(text) if STREET_WORD.search(text) else ():
        yield Entity(
            *match.span(),
            "street",
            " ".join(extract_identifying_parts(match[0])).lower(),
        )


def _find_name_mentions(text: str, emails: list[str]) -> Iterator[Entity]:
    """Yield every occurrence in `text` of each word of a name detected from context or an email address."""
    kind_by_word = {}
    for gender, (first, *rest) in chain(
        _find_names_by_context(text), _find_names_by_email(text, emails)
    ):
        known_gender = GENDER_BY_NAME.get(first)
        # A single word can be a given name ("Dr. Anna") or a surname ("Mrs. Thomas").
        is_given_name = rest or (known_gender and gender in (known_gender, "unknown"))
        kind_by_word.setdefault(
            first, f"given_{known_gender or gender}" if is_given_name else "surname"
        )
        for pos, word in enumerate(rest, start=1):
            is_given_name = pos < len(rest) and word in GENDER_BY_NAME
            kind_by_word.setdefault(
                word, f"given_{GENDER_BY_NAME[word]}" if is_given_name else "surname"
            )
    for match in _NAME_WORD.finditer(text) if kind_by_word else ():
        if (word := match[0].lower()) in kind_by_word and match[
            0
        ] not in _GENDER_OF_TITLE:
            yield Entity(*match.span(), kind_by_word[word], word)


def _find_names_by_context(text: str) -> Iterator[tuple[str, list[str]]]:
    """Yield (title gender, words) for each name that follows a title or introduction, or has a known given name."""
    for pattern in (_PERSON, _CASELESS_PERSON) if _NAME_CUE.search(text) else ():
        for match in pattern.finditer(text):
            first, *rest = words = [
                word.lower() for word in match.captures(2) + match.captures(3)
            ]
            if not (match[2] and set(rest) == {first}):
                yield _GENDER_OF_TITLE.get(match[1], "unknown"), words


def _find_names_by_email(
    text: str, emails: list[str]
) -> Iterator[tuple[str, list[str]]]:
    """Yield two-word names that match the local part of one of `emails` or precede an address in angle brackets."""
    local_parts = {
        tuple(re.findall(r"[^\W\d_]+", email.rpartition("@")[0])) for email in emails
    }
    for match in _TWO_WORD_NAME.finditer(text, overlapped=True) if emails else ():
        given_name = match[1].lower()
        surname = match[2].lower()
        if match[3] or local_parts & {
            (given_name, surname),
            (surname, given_name),
            (given_name[0], surname),
        }:
            yield "unknown", [given_name, surname]
