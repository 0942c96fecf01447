"""PII entity types, with their detection patterns and format-preserving surrogate generators."""

from __future__ import annotations

import ipaddress
import random
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

from daybook.llm.names import (
    GENDERED_ENDINGS,
    GENDERS,
    STREET_WORDS,
    TITLES,
    detect_script,
)


class Mention(NamedTuple):
    """A detected PII span. Mentions with equal ``kind`` and ``identity`` are one entity, regardless of formatting."""

    start: int
    end: int
    kind: str
    identity: str
    gender: str = ""


def _randomize_characters(identity: str, rng: random.Random) -> str:
    """Replace each digit with a random digit, and each letter with a random vowel or consonant of the same script."""

    def randomize_char(char: str) -> str:
        script = detect_script(char)
        letters = script.vowels if char in script.vowels else script.consonants
        return rng.choice(string.digits if char.isdigit() else letters)

    return "".join(
        randomize_char(char) if char.isalnum() else char for char in identity
    )


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is zero for a card number with a valid check digit."""
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _fake_card_number(identity: str, rng: random.Random) -> str:
    payload = identity[0] + _randomize_characters(identity[1:-1], rng)
    return payload + str(
        (luhn_remainder(identity) - luhn_remainder(payload + "0")) % 10
    )


def _fake_iban(identity: str, rng: random.Random) -> str:
    country = identity[:2]
    account = _randomize_characters(identity[4:], rng)
    remainder = (
        int("".join(str(int(char, 36)) for char in f"{account}{country}00")) % 97
    )
    return f"{country}{98 - remainder:02d}{account}"


def _fake_email(identity: str, rng: random.Random) -> str:
    address, _, tld = identity.rpartition(".")
    return f"{_randomize_characters(address, rng)}.{tld}"


def _fake_ipv4_address(identity: str, rng: random.Random) -> str:
    lengths = [min(len(octet), 3) for octet in identity.split(".")]
    return ".".join(
        str(rng.randrange(10 ** (length - 1), min(10**length, 256)))
        for length in lengths
    )


def _fake_hex_key(identity: str, rng: random.Random) -> str:
    return "".join(rng.choices("0123456789abcdef", k=len(identity)))


def _fake_ipv6_address(identity: str, rng: random.Random) -> str:
    """Randomize an IPv6 address, preserving the first group (the address type) and any ``::`` zero compression."""
    prefix, *groups = (group[:4] for group in identity.split(":"))
    random_groups = (
        group and f"{rng.randrange(16 ** (len(group) - 1), 16 ** len(group)):x}"
        for group in groups
    )
    return ":".join([prefix, *random_groups])


def _compress_ipv6(address: str) -> str:
    return ipaddress.IPv6Address(address).compressed


def _fake_street_address(identity: str, rng: random.Random) -> str:
    """Randomize an address, preserving street keywords and avoiding a leading zero in the house number."""
    randomized = _STREET_WORD_OR_CHARACTER.sub(
        lambda match: match["word"] or _randomize_characters(match[0], rng), identity
    )
    return regex.sub(r"\b0", str(rng.randrange(1, 10)), randomized)


class EntityFormat(NamedTuple):
    """A fixed-format entity type. In ``pattern``, any prefix before ``\\K`` is excluded from the match and preserved.

    ``noise`` lists the separators ignored when comparing entities, and ``canonical`` normalizes the remaining value.
    """

    pattern: str
    invent: Callable[[str, random.Random], str] = _randomize_characters
    noise: str = ""
    canonical: Callable[[str], str] = str


_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_NO_DIGIT_BEFORE = r"(?<![0-9]\.?)"
_NO_DIGIT_AFTER = r"(?!\.?[0-9])"
_HEX_PAIR = "[0-9A-Fa-f]{2}"
_HEX_GROUP = "[0-9A-Fa-f]{1,4}"
_NAME = r"\p{Lu}(?:'\p{Lu})?\p{Ll}+(?:-?\p{Lu}\p{Ll}+)*"
_STREET = {
    position: f"(?:{'|'.join(words)})" for position, words in STREET_WORDS.items()
}
_STREET_NAME = rf"(?:{_STREET['particle']} ){{0,2}}{_NAME}(?: {_NAME})?"
_STREET_WORD_OR_CHARACTER = regex.compile(
    rf"(?i)(?<word>\b(?:{'|'.join(_STREET.values())})\b|{_STREET['ending']}\b)|."
)

ENTITY_FORMATS = {
    "email": EntityFormat(
        r"(?<![\w.+-])[\w.+-]++@(?:[\w-]++\.)+[^\W\d_]{2,}", _fake_email
    ),
    "hex_key": EntityFormat(
        r"""(?i:token|secret|password|api_?key)["']? *[:=] *["']?\K[0-9A-Fa-f]{16,}\b""",
        _fake_hex_key,
    ),
    "access_key": EntityFormat(r"\bAKIA\K[A-Z0-9]{12,}\b"),
    "iban": EntityFormat(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4})(?: ?[0-9]{4}){2,6}(?: ?[0-9]{1,3})?\b",
        _fake_iban,
        " ",
    ),
    "card": EntityFormat(
        rf"{_NO_DIGIT_BEFORE}\b(?:[0-9]{{4}}[ -]?){{3}}[0-9]{{3,4}}\b{_NO_DIGIT_AFTER}",
        _fake_card_number,
        " -",
    ),
    "ip_address": EntityFormat(
        rf"{_NO_DIGIT_BEFORE}{_OCTET}(?:\.{_OCTET}){{3}}{_NO_DIGIT_AFTER}",
        _fake_ipv4_address,
    ),
    # Match only global, unique local and link-local addresses to avoid false positives on code such as face::add.
    "ipv6_address": EntityFormat(
        rf"(?<![\w:])(?:[23][0-9A-Fa-f]{_HEX_PAIR}|[Ff][CcDd]{_HEX_PAIR}|[Ff][Ee]80)"
        rf"(?:(?::{_HEX_GROUP}){{7}}|(?!(?:::?{_HEX_GROUP}){{7}})(?::{_HEX_GROUP})*:(?::{_HEX_GROUP})+)(?!:*\w)",
        _fake_ipv6_address,
        canonical=_compress_ipv6,
    ),
    "mac_address": EntityFormat(
        rf"(?<!\w|\b{_HEX_PAIR}[:-]){_HEX_PAIR}([:-])(?:{_HEX_PAIR}\1){{4}}{_HEX_PAIR}(?![:-]?\w)",
        _fake_hex_key,
        ":-",
    ),
    "street_address": EntityFormat(
        rf"\b[0-9]{{1,5}}(?: {_STREET_NAME} {_STREET['after']}|,? (?i:{_STREET['before']}) {_STREET_NAME})\b"
        rf"|\b(?:\p{{Lu}}\p{{Ll}}+{_STREET['ending']}|(?i:{_STREET['before']}) {_STREET_NAME},?) [0-9]{{1,3}}\b"
        r"(?![ .-]?[0-9]|[\w.+-]*@)",
        _fake_street_address,
        ",",
    ),
    "social_security": EntityFormat(
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])", noise="-"
    ),
    "phone": EntityFormat(
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
        r"|\+(?:[17]|[0-9]{2,3}(?=[ .-])|[0-9]{2})[ .-]?\K\(?[0-9](?:\)?[ .-]?[0-9]){7,11}?(?![0-9]|[ .-][0-9]{1,4}\b)",
        noise=" .()-",
    ),
}

_PATTERNS = {
    kind: regex.compile(entity_format.pattern)
    for kind, entity_format in ENTITY_FORMATS.items()
}
_GIVEN = "|".join(name.capitalize() for name in GENDERS)
_TITLE = "|".join(TITLES)
_NAME_WORD = regex.compile(rf"\b{_NAME}\b")
_AFTER_TITLE = regex.compile(rf"\.? (?:({_NAME}) )?({_NAME})\b")
_AFTER_GIVEN_NAME = regex.compile(rf" (?:\p{{Lu}}\. )?({_NAME})\b")

# RE2 prefilters that match every text containing a fixed-format entity or a name, respectively.
FORMAT_PREFILTER_PATTERN = r"[0-9@]|[A-Fa-f:-]{16}|::|AKIA"
NAME_PREFILTER_PATTERN = rf"(?:{_GIVEN}|{_TITLE})\.? \p{{Lu}}"


def formatted_mentions(text: str) -> Iterator[Mention]:
    for kind, pattern in _PATTERNS.items():
        for match in pattern.finditer(text):
            normalized = (
                match[0]
                .lower()
                .translate(str.maketrans("", "", ENTITY_FORMATS[kind].noise))
            )
            yield Mention(
                *match.span(), kind, ENTITY_FORMATS[kind].canonical(normalized)
            )


def name_mentions(text: str) -> Iterator[Mention]:
    """Detect person names starting with a title or known given name, then yield every occurrence of their parts."""
    words = list(_NAME_WORD.finditer(text))
    name_parts = {}
    for word in words:
        if word[0] in TITLES and (match := _AFTER_TITLE.match(text, word.end())):
            given_name = match[1] or ""
            surname = match[2]
            gender = TITLES[word[0]]
        elif word[0].lower() in GENDERS and (
            match := _AFTER_GIVEN_NAME.match(text, word.end())
        ):
            given_name = word[0]
            surname = match[1]
            gender = ""
        else:
            continue
        name_parts[given_name] = ("given_name", GENDERS.get(given_name.lower(), gender))
        name_parts.setdefault(surname, ("surname", ""))
    for word in words:
        if word[0] in name_parts and word[0] not in TITLES:
            kind, gender = name_parts[word[0]]
            suffix = (
                next(filter(word[0].endswith, GENDERED_ENDINGS), "")
                if kind == "surname"
                else ""
            )
            yield Mention(
                word.start(),
                word.end() - len(suffix),
                kind,
                word[0].removesuffix(suffix).lower(),
                gender,
            )


def invent(
    kind: str, identity: str, gender: str, rng: random.Random, relaxation: int
) -> str:
    """Generate a surrogate resembling ``identity``. Higher ``relaxation`` trades resemblance for more possible values."""
    if kind in ENTITY_FORMATS:
        for _ in range(relaxation // 2):
            index = rng.choice(
                [index for index, char in enumerate(identity) if char.isalnum()]
            )
            identity = identity[: index + 1] + identity[index:]
        return ENTITY_FORMATS[kind].invent(identity, rng)
    script = detect_script(identity)
    if gender and not relaxation:
        return rng.choice(script.given_names[gender])
    stem = (script.consonants[0] + script.vowels[0]) * (
        1 + (len(identity) > 5) + relaxation // 2
    ) + script.consonants[0]
    return _randomize_characters(stem, rng) + rng.choice(script.endings[gender])


def apply_original_format(original: str, kind: str, surrogate: str) -> str:
    """Format a surrogate with the casing and separators of the text it replaces."""
    if kind not in ENTITY_FORMATS:
        return surrogate.capitalize()
    surrogate_chars = iter(surrogate.upper() if original.isupper() else surrogate)
    formatted = ""
    for old_char in original:
        new_char = (
            old_char
            if old_char in ENTITY_FORMATS[kind].noise
            else next(surrogate_chars, "")
        )
        formatted += new_char.upper() if old_char.isupper() else new_char
    return formatted + "".join(surrogate_chars)
