"""Generate surrogate values for PII entities and format them to match the original mentions."""

import hmac
import ipaddress
import random
import re
import string
from dataclasses import dataclass, field
from datetime import date

from zonewatt.llm.entities import infer_date_order, iban_remainder, luhn_remainder
from zonewatt.llm.names import (
    GIVEN_NAME_SUFFIXES,
    GIVEN_NAMES,
    generate_pseudoword,
    detect_script,
    split_surname,
)
from zonewatt.llm.streets import replace_identifying_parts

# Reserved for documentation or unassigned, so a surrogate never points to a real recipient or host.
EMAIL_DOMAINS = ("example.com", "example.net", "example.org")
IPV4_RANGE = ipaddress.ip_network("240.0.0.0/5")
IPV6_RANGE = ipaddress.ip_network("2001:db8::/32")
# After this many collisions, treat the format's value space as exhausted and lengthen the surrogate.
ATTEMPTS_PER_LENGTH = 6
# A large corpus contains every common value of these kinds, so the first attempt permutes the real values.
PERMUTED_KINDS = ("given_female", "given_male", "birth_date")


@dataclass(frozen=True)
class SurrogateGenerator:
    """Derives surrogates deterministically from an entity and `secret`. They reveal nothing without the secret."""

    secret: bytes = field(repr=False)

    def invent(self, kind: str, value: str, attempt: int) -> str:
        """Generate a surrogate of the same kind as `value`. Each `attempt` produces a new candidate."""
        rng = self._dice(kind, value, attempt)
        extra_length = attempt // ATTEMPTS_PER_LENGTH
        match kind:
            case "surname" | "given_unknown":
                return self._surname(value, attempt)
            case "birth_date":
                return self._birth_date(date.fromisoformat(value), attempt).isoformat()
            case "street":
                return " ".join(
                    self._street_part(part, attempt, rng) for part in value.split()
                )
            case "email":
                return self._email(value, attempt, rng)
            case "ipv4" | "ipv6":
                network = (
                    IPV4_RANGE if kind == "ipv4" and not extra_length else IPV6_RANGE
                )
                return str(network[rng.randrange(network.num_addresses)])
            case "card":
                body = value[0] + _random_digits(len(value) - 2 + extra_length, rng)
                return body + str(-luhn_remainder(body + "0") % 10)
            case "iban":
                account = _randomise_preserving_format(value[4:], rng) + _random_digits(
                    extra_length, rng
                )
                return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + account):02}{account}"
            case "ssn":
                # Area numbers 900 and above are never issued.
                return "9" + _random_digits(len(value) - 1 + extra_length, rng)
            case "phone":
                return rng.choice("23456789") + _random_digits(
                    len(value) - 1 + extra_length, rng
                )
            case "secret":
                return _randomise_preserving_format(value, rng) + _random_digits(
                    extra_length, rng
                )
        return self._given_name(value, kind.removeprefix("given_"), attempt)

    def _dice(self, *seed_parts: object) -> random.Random:
        return random.Random(
            hmac.digest(self.secret, "\0".join(map(str, seed_parts)).encode(), "sha256")
        )

    def _given_name(self, name: str, gender: str, attempt: int) -> str:
        """Map a known name through a collision-free keyed permutation. Other names and retries get a pseudoword."""
        script = detect_script(name)
        known_names = GIVEN_NAMES.get((script, gender), "").split()
        if name in known_names and not attempt:
            self._dice(script, gender).shuffle(known_names)
            return known_names[known_names.index(name) - 1]
        stem = generate_pseudoword(
            name,
            3 + 2 * (attempt // ATTEMPTS_PER_LENGTH),
            self._dice("given", name, attempt),
        )
        return stem + GIVEN_NAME_SUFFIXES.get(gender, {}).get(script, "")

    def _surname(self, surname: str, attempt: int) -> str:
        stem, suffix = split_surname(surname)
        length = len(stem) + attempt // ATTEMPTS_PER_LENGTH
        return (
            generate_pseudoword(
                stem, length | bool(suffix), self._dice("surname", stem, attempt)
            )
            + suffix
        )

    def _birth_date(self, day: date, attempt: int) -> date:
        """Map a date through a keyed permutation of the days in its year, preserving ages and avoiding collisions."""
        ordinals = list(
            range(
                date(day.year, 1, 1).toordinal(), date(day.year + 1, 1, 1).toordinal()
            )
        )
        self._dice("birthdays", day.year).shuffle(ordinals)
        # A date can only collide with a date-formatted secret. Nearby dates may all be taken, so retries jump far back.
        return date.fromordinal(
            ordinals[ordinals.index(day.toordinal()) - 1] - attempt**3
        )

    def _street_part(self, part: str, attempt: int, rng: random.Random) -> str:
        """Replace one address part. Street names do not depend on the house number, so neighbours share a street."""
        extra_length = attempt // ATTEMPTS_PER_LENGTH
        if part.isdecimal():
            return rng.choice("123456789") + _random_digits(
                len(part) - 1 + extra_length, rng
            )
        return generate_pseudoword(
            part, len(part) + extra_length, self._dice("street", part, extra_length)
        )

    def _email(self, address: str, attempt: int, rng: random.Random) -> str:
        """Replace an email. Local-part names get the same surrogates as in free text, and domains map consistently."""

        def replace_token(match: re.Match) -> str:
            if match[0].isdecimal():
                return _random_digits(len(match[0]), rng)
            genders = [
                gender
                for (_, gender), names in GIVEN_NAMES.items()
                if match[0] in names.split()
            ]
            return (
                self._given_name(match[0], genders[0], attempt)
                if genders
                else self._surname(match[0], attempt)
            )

        local_part, _, domain = address.rpartition("@")
        local_part = re.sub(
            r"\d+|[^\W\d_]+", replace_token, local_part
        ) + _random_digits(attempt // ATTEMPTS_PER_LENGTH, rng)
        host_rng = self._dice("host", domain)
        return f"{local_part}@{generate_pseudoword('a', 7, host_rng)}.{host_rng.choice(EMAIL_DOMAINS)}"


def match_format(mention: str, kind: str, surrogate: str) -> str:
    """Format the surrogate with the mention's separators, digit script and capitalisation."""
    if kind in ("card", "iban", "phone", "ssn"):
        new_chars = iter(surrogate)
        return "".join(
            _match_digit_script(old, next(new_chars)) if old.isalnum() else old
            for old in mention
        ) + "".join(new_chars)
    if kind == "street":
        parts = iter(surrogate.split())
        return replace_identifying_parts(
            mention, lambda old: _match_case(old, next(parts))
        )
    if kind == "birth_date":
        date_parts = (
            getattr(date.fromisoformat(surrogate), name)
            for name in infer_date_order(mention)
        )
        return re.sub(
            r"\d+", lambda match: str(next(date_parts)).zfill(len(match[0])), mention
        )
    return surrogate if kind == "secret" else _match_case(mention, surrogate)


def _match_case(mention: str, surrogate: str) -> str:
    if mention.isupper():
        return surrogate.upper()
    return surrogate.capitalize() if mention[0].isupper() else surrogate


def _match_digit_script(old: str, new: str) -> str:
    return (
        chr(ord(old) - int(old) + int(new))
        if old.isdecimal() and new.isdecimal()
        else new
    )


def _random_digits(count: int, rng: random.Random) -> str:
    return "".join(rng.choices(string.digits, k=count))


def _randomise_preserving_format(value: str, rng: random.Random) -> str:
    """Randomise digits and letters, preserving character class and case. Hexadecimal values stay hexadecimal."""
    n_letters = 6 if set(value) <= set(string.hexdigits) else 26

    def replace_char(char: str) -> str:
        if char.isalpha():
            return rng.choice(
                (string.ascii_uppercase if char.isupper() else string.ascii_lowercase)[
                    :n_letters
                ]
            )
        return rng.choice(string.digits) if char.isalnum() else char

    return "".join(map(replace_char, value))
