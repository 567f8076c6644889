"""Detect personally identifiable information (PII) in a single text.

Each mention identifies its *entity* as ``kind:value``, with the value in canonical form, so all formatting
variants of an address, number or name resolve to the same entity.
"""

import unicodedata
from collections.abc import Iterator
from ipaddress import AddressValueError, IPv6Address
from typing import NamedTuple

import regex

# Common given names (excluding those that are also ordinary words) and honorifics, grouped by gender.
GIVEN_NAMES = {
    "female_name": """
        Alice Amelia Ana Andrea Anna Barbara Camille Carmen Catherine Charlotte Chloé Claire Claudia Cristina Elena
        Elizabeth Emily Emma Fatima Françoise Hannah Helga Ingrid Isabel Isabelle Jane Jennifer Jessica Julia Karen
        Katharina Laura Linda Lisa Lucía Margaret Maria María Marie Mary Monika Nathalie Olivia Patricia Priya Sabine
        Sandra Sarah Sophie Susan Ursula Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна Ελένη Κατερίνα Μαρία
    """.split(),
    "male_name": """
        Ahmed Alejandro Alexander Andreas Andrew Antonio Carlos Charles Christopher Daniel David Diego Francisco
        François George Hans Jacques James Javier Jean John José Joseph Juan Jürgen Klaus Luis Lukas Manuel Matthew
        Michael Michel Miguel Mohammed Nicolas Pablo Paul Pedro Peter Philippe Pierre Rahul Richard Robert Stefan
        Thomas William Wolfgang Александр Алексей Андрей Дмитрий Иван Михаил Сергей Γιάννης Γιώργος Δημήτρης Νίκος
    """.split(),
}
TITLES = {
    "female_name": "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Srta Госпожа госпожа Κυρία κυρία".split(),
    "male_name": "Mr Sir Herr Herrn Monsieur Señor Sr Господин господин Κύριος κύριος".split(),
    "given_name": "Dr Prof Mx".split(),
}
# Street types by language, and the particles that link them to a street name.
STREET_WORDS = {
    "en": "Street|Avenue|Road|Lane|Boulevard",
    "fr": "rue|avenue|boulevard|chemin|impasse",
    "es": "calle|avenida|paseo",
    "de": "straße|strasse|gasse|allee",
    "particle": "de|du|des|del|la|las|los",
}

_HOUSE_NUMBER = r"(?!(?:19|20)\d\d\b)[1-9][0-9]{0,4}"
_PLACE_WORD = r"\p{Lu}\p{Ll}{2,30}"
_PLACE_NAME = rf"{_PLACE_WORD}(?:[ -]{_PLACE_WORD}){{0,2}}"
_PLACE_NAME_WITH_PARTICLES = (
    rf"(?: (?:{STREET_WORDS['particle']})){{0,2}} {_PLACE_NAME}"
)
_STREET_PATTERNS = (
    rf"{_HOUSE_NUMBER} {_PLACE_NAME} (?:{STREET_WORDS['en']})",
    rf"{_HOUSE_NUMBER},? (?i:{STREET_WORDS['fr']}){_PLACE_NAME_WITH_PARTICLES}",
    rf"(?i:{STREET_WORDS['es']}){_PLACE_NAME_WITH_PARTICLES},? {_HOUSE_NUMBER}",
    rf"{_PLACE_WORD}(?:-{_PLACE_WORD}){{0,2}}-?(?i:{STREET_WORDS['de']}) {_HOUSE_NUMBER}",
)
_HEX = "[0-9A-Fa-f]"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_NORTH_AMERICAN_PHONE = r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
_INTERNATIONAL_PHONE = r"\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12}"
# If two patterns match at the same offset, the one listed first takes precedence.
_PATTERNS = {
    "email": r"(?<![\w.%+-])[.%+-]*+\K[\w.%+-]{1,254}+@(?:[^\W_][\w-]{0,62}\.){1,8}\p{L}{2,24}",
    "ip": rf"(?<!\w|\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    # Match only global, private and link-local ranges to avoid false positives such as ``1::2`` in source code.
    "ipv6": rf"(?<!\w)(?:[23]{_HEX}|[Ff][C-Ec-e]){_HEX}{{2}}(?:::?{_HEX}{{1,4}}+){{1,7}}+(?![:.]{_HEX})",
    "mac": rf"(?<!\w|\b{_HEX}{{2}}[:-]){_HEX}{{2}}(?:(?::{_HEX}{{2}}){{5}}|(?:-{_HEX}{{2}}){{5}})(?![:-]{_HEX})",
    "iban": r"(?<!\w)[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "card": r"(?<![\w+]|\d\.)(?:\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "ssn": r"(?<![\w-])\d{3}-\d\d-\d{4}",
    "phone": rf"(?<!\w)(?:{_NORTH_AMERICAN_PHONE}|{_INTERNATIONAL_PHONE})",
    "street": rf"\b(?:{'|'.join(_STREET_PATTERNS)})",
}
_IDENTIFIER_REGEXES = {
    kind: regex.compile(rf"{pattern}(?!\w)") for kind, pattern in _PATTERNS.items()
}

_KIND_BY_NAME = {
    name.lower(): kind for kind, names in GIVEN_NAMES.items() for name in names
}
_KIND_BY_TITLE = {title: kind for kind, titles in TITLES.items() for title in titles}
_NAME_WORD = r"\p{Lu}[\p{L}\p{M}]*+(?:['’-]\p{Lu}[\p{L}\p{M}]++){0,3}(?<=\w\w)\b"
_GIVEN_NAME = "|".join(
    spelling
    for names in GIVEN_NAMES.values()
    for name in names
    for spelling in (name, name.upper())
)
_TITLE = rf"(?:{'|'.join(_KIND_BY_TITLE)})"
_PERSON = regex.compile(
    rf"\b(?:(?:(?P<title>{_TITLE})\.? )++|(?=(?:{_GIVEN_NAME})\b))(?P<name>{_NAME_WORD})"
    rf"(?: (?P<name>(?:{_GIVEN_NAME})\b)(?= \p{{Lu}}))?(?: (?P<name>{_NAME_WORD}))?"
)
_CAPITALISED = regex.compile(rf"\b{_NAME_WORD}")

# Cheap prefilters in RE2 syntax. Any text containing an identifier or a name matches the corresponding one.
IDENTIFIER_PREFILTER = rf"[@\p{{Nd}}]|{_HEX}(?:::?|-){_HEX}"
NAME_PREFILTER = rf"(?:^|\PL)(?:{_TITLE}\.? |(?:{_GIVEN_NAME})(?:\PL|$))"


class Mention(NamedTuple):
    start: int
    end: int
    entity: str


def find_mentions(
    text: str, identifiers: bool = True, names: bool = True
) -> list[Mention]:
    """Return mentions in text order, with offsets in code points. If two overlap, keep only the first."""
    candidates = [
        *(_find_identifiers(text) if identifiers else ()),
        *(_names(text) if names else ()),
    ]
    mentions = []
    for mention in sorted(candidates, key=lambda mention: mention.start):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def normalize_text(text: str) -> str:
    """Lowercase the text and convert its digits to ASCII, preserving character offsets."""
    return "".join(str(unicodedata.decimal(char, char.lower()[0])) for char in text)


def _find_identifiers(text: str) -> Iterator[Mention]:
    for kind, pattern in _IDENTIFIER_REGEXES.items():
        for match in pattern.finditer(text):
            if value := _canonicalize(kind, normalize_text(match[0])):
                yield Mention(*match.span(), f"{kind}:{value}")


def _canonicalize(kind: str, normalized: str) -> str | None:
    """Return the canonical form of an identifier, or None if it is invalid."""
    match kind:
        case "email":
            return normalized
        case "street":
            return normalized.replace(",", "")
        case "ipv6":
            try:
                return IPv6Address(normalized).exploded
            except AddressValueError:
                return None
    # North American phone numbers are equivalent with or without the country code.
    value = normalized if kind == "ip" else regex.sub(r"^\+1|[ ().:-]", "", normalized)
    # The patterns may match digits from a newer Unicode version than this Python can normalize.
    return value if value.isascii() else None


def _names(text: str) -> Iterator[Mention]:
    """Detect people by a title or known given name, then yield every capitalized occurrence of their names."""
    detected_kinds = {}
    for person in _PERSON.finditer(text):
        names = [name.lower() for name in person.captures("name")]
        title_kinds = (_KIND_BY_TITLE[title] for title in person.captures("title"))
        given_name_kind = next(
            (kind for kind in title_kinds if kind != "given_name"), "given_name"
        )
        for name in names:
            fallback_kind = "family_name" if name == names[-1] else given_name_kind
            detected_kinds.setdefault(
                name, _KIND_BY_NAME.get(name.split("-")[0], fallback_kind)
            )
    for word in _CAPITALISED.finditer(text) if detected_kinds else ():
        if (name := word[0].lower()) in detected_kinds:
            yield Mention(*word.span(), f"{detected_kinds[name]}:{name}")
