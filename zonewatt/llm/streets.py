"""Patterns for detecting street addresses and separating their identifying parts from generic terms."""

import re
from collections.abc import Callable

import regex

# Street types, grouped by their position in an address. Abbreviations may be followed by a full stop.
TYPES_AFTER_NAME = (
    "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Terrace|Crescent"
)
TYPES_AFTER_NUMBER = "rue|avenue|boulevard|chemin|impasse|allée|quai"
TYPES_BEFORE_NAME = "Calle|Avenida|Paseo|Plaza|Viale|Piazza|улица|ул|проспект|Οδός"
STREET_SUFFIXES = "straße|strasse|str|gasse|allee|weg"
# Particles that may precede the street name or house number.
PARTICLES = "de|del|della|di|du|des|la|le|les|los|las|l|d|д"

_HOUSE_NUMBER = r"[1-9][0-9]{0,4}[A-Ca-c]?(?!\w|[.:-]\d)"
_STREET_NAME = r"\p{Lu}\p{Ll}{1,30}(?:[ -]\p{Lu}\p{Ll}{1,30}){0,2}"
_OPTIONAL_PARTICLES = rf"(?:(?:{PARTICLES})(?:\.? |['’])){{0,2}}"
_ADDRESS_FORMATS = (
    rf"(?<!\b(?i:in|since|until|by) ){_HOUSE_NUMBER} {_STREET_NAME} (?:{TYPES_AFTER_NAME})",
    rf"{_HOUSE_NUMBER},? (?i:{TYPES_AFTER_NUMBER}) {_OPTIONAL_PARTICLES}{_STREET_NAME}",
    rf"(?:{TYPES_BEFORE_NAME})\.? {_OPTIONAL_PARTICLES}{_STREET_NAME},? {_OPTIONAL_PARTICLES}{_HOUSE_NUMBER}",
    rf"\p{{Lu}}\p{{Ll}}{{2,30}}(?:{STREET_SUFFIXES})(?:(?<=str)\.)? {_HOUSE_NUMBER}",
)
STREET_ADDRESS = regex.compile(rf"(?<!\w)(?:{'|'.join(_ADDRESS_FORMATS)})(?!\w)")
# Cheap prefilter: every address contains a street type, which is much faster to search for.
STREET_WORD = re.compile(
    rf"(?:{TYPES_AFTER_NAME}|{TYPES_AFTER_NUMBER}|{TYPES_AFTER_NUMBER.title()}|{TYPES_BEFORE_NAME}|{STREET_SUFFIXES})\b"
)

_GENERIC_TERMS = rf"\b(?:{TYPES_AFTER_NAME}|{TYPES_AFTER_NUMBER}|{TYPES_BEFORE_NAME}|{PARTICLES})\b|(?:{STREET_SUFFIXES})\b"
_ADDRESS_PART = regex.compile(
    rf"(?i){_GENERIC_TERMS}|([0-9]+|(?<![0-9])\p{{L}}+?(?=(?:{STREET_SUFFIXES})?\b))"
)


def extract_identifying_parts(address: str) -> list[str]:
    """Return the house number and the words of the street name, in order of appearance."""
    return [part for part in _ADDRESS_PART.findall(address) if part]


def replace_identifying_parts(address: str, replace: Callable[[str], str]) -> str:
    """Return the address with `replace` applied to each identifying part (see `extract_identifying_parts`)."""
    return _ADDRESS_PART.sub(
        lambda match: replace(match[1]) if match[1] else match[0], address
    )
