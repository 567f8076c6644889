"""Generate surrogates for PII entities from a secret key and format them to match the original mentions."""

import hmac
import re
import string
import unicodedata
from collections.abc import Callable, Sequence
from ipaddress import IPv6Address
from itertools import count
from typing import Any

from offerlab.llm.pii_mentions import STREET_WORDS

ChoiceFn = Callable[[Sequence], Any]

# Consonants, vowels, and suffixes for each kind of name, by Unicode script.
_CONSONANTS_AND_VOWELS = {
    "LATIN": ("bdfgklmnprstv", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу"),
    "GREEK": ("βγδθκλμνπρστφ", "αεηιο"),
}
NAME_ENDINGS = {
    "LATIN": {
        "female_name": ("a", "ina", "elle"),
        "male_name": ("o", "an", "us"),
        "family_name": ("er", "ez", "son"),
    },
    "CYRILLIC": {
        "female_name": ("ина", "ия"),
        "male_name": ("ий", "ан"),
        "family_name": ("енко", "ук"),
    },
    "GREEK": {
        "female_name": ("ία", "ίνη"),
        "male_name": ("ός", "ής"),
        "family_name": ("όγλου",),
    },
}
# Family name suffixes that indicate gender and are therefore preserved.
_GENDERED_ENDINGS = (
    "ова",
    "ева",
    "ина",
    "ская",
    "ов",
    "ев",
    "ин",
    "ский",
    "ος",
    "ης",
    "ας",
    "ου",
    "η",
)

# Captures the house number or street name to replace. Street types and particles are preserved.
_STREET_PART = re.compile(
    rf"(?P<house>\d+)|\b(?:{'|'.join(STREET_WORDS.values())})\b|(?P<name>\w+?)(?P<kind>{STREET_WORDS['de']}|)\b",
    re.IGNORECASE,
)

_OCTETS_BY_WIDTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
# After this many collisions a surrogate may be longer than the original, since short values may be exhausted.
_MAX_STRICT_FORMAT_ATTEMPTS = 4


def generate_surrogate(entity: str, secret: bytes, attempt: int) -> str:
    """Generate a canonical surrogate of the entity's kind and format. Linking it to the entity requires ``secret``."""
    kind, value = entity.split(":", 1)
    relax_format = attempt >= _MAX_STRICT_FORMAT_ATTEMPTS

    def make_chooser(seed: str) -> ChoiceFn:
        digests = (
            hmac.digest(secret, f"{counter}:{kind}:{seed}".encode(), "sha256")
            for counter in count()
        )
        return lambda options: options[int.from_bytes(next(digests)) % len(options)]

    choose = make_chooser(f"{attempt}:{value}")
    match kind:
        case "email":
            local, domain = value.rsplit("@", 1)
            host, tld = domain.rsplit(".", 1)
            # Seed the host with the domain only, so addresses in the same domain share a surrogate domain.
            return f"{_scramble(local + '0' * attempt * relax_format, choose)}@{_scramble(host, make_chooser(domain))}.{tld}"
        case "ip":
            widths = [len(octet) for octet in value.split(".")]
            return ".".join(
                str(choose(range(1, 255) if relax_format else _OCTETS_BY_WIDTH[width]))
                for width in widths
            )
        case "ipv6":
            prefix, *groups = value.split(":")
            # Preserve each group's leading zeros so the surrogate can be compressed like the original.
            widths = [4 if relax_format else len(group.lstrip("0")) for group in groups]
            return ":".join(
                [
                    prefix,
                    *(
                        f"{choose(range(16**width // 16, 16**width)):04x}"
                        for width in widths
                    ),
                ]
            )
        case "mac":
            return f"{value[:2]}{choose(range(16**10)):010x}"
        case "street":
            # Seed by street name only, so addresses on one street share a surrogate street until house numbers run out.
            return _generate_street_address(
                value,
                choose,
                choose if relax_format else make_chooser(value.strip(string.digits)),
            )
        case "card":
            payload = value[0] + _scramble(value[1:-1], choose)
            return payload + str((_luhn_sum(value) - _luhn_sum(payload + "0")) % 10)
        case "iban":
            account = _scramble(value[4:], choose)
            remainder = (
                int("".join(str(int(char, 36)) for char in f"{account}{value[:2]}00"))
                % 97
            )
            return f"{value[:2]}{98 - remainder:02d}{account}"
        case "ssn":
            return f"{choose(range(1, 666)):03d}{choose(range(1, 100)):02d}{choose(range(1, 10_000)):04d}"
        case "phone":
            country_code = (
                value[: 2 if value.startswith("+7") else 3]
                if value.startswith("+")
                else ""
            )
            return (
                country_code
                + choose("23456789")
                + _scramble(value[len(country_code) + 1 :], choose)
            )
        case "family_name" if suffix := next(
            (ending for ending in _GENDERED_ENDINGS if value.endswith(ending)), ""
        ):
            # Seed by stem only, so the masculine and feminine forms of a family name share a surrogate stem.
            return (
                _generate_name_stem(
                    value,
                    make_chooser(f"{attempt}:{value.removesuffix(suffix)}"),
                    attempt,
                )
                + suffix
            )
        case _:
            return _generate_name_stem(value, choose, attempt) + choose(
                NAME_ENDINGS.get(script_of(value[0]), {}).get(kind, ("",))
            )


def match_mention_format(surrogate: str, kind: str, mention: str) -> str:
    """Format the surrogate to match the mention's capitalization, separators and digit script."""
    if kind.endswith("name"):
        return surrogate.upper() if mention.isupper() else surrogate.title()
    if kind == "ip" or (kind == "email" and len(surrogate) != len(mention)):
        return surrogate
    if kind in ("ipv6", "mac"):
        formatted = (
            _compress_ipv6(surrogate, mention)
            if kind == "ipv6"
            else bytes.fromhex(surrogate).hex(mention[2])
        )
        return formatted.upper() if mention.isupper() else formatted
    output_chars = list(mention)
    alnum_positions = [pos for pos, char in enumerate(mention) if char.isalnum()]
    # Replace right to left to preserve a country code that the canonical value omits.
    for pos, char in zip(
        reversed(alnum_positions), filter(str.isalnum, reversed(surrogate))
    ):
        original_char = mention[pos]
        if original_char.isdecimal():
            output_chars[pos] = chr(ord(original_char) - int(original_char) + int(char))
        else:
            output_chars[pos] = char.upper() if original_char.isupper() else char
    return "".join(output_chars)


def script_of(char: str) -> str:
    return unicodedata.name(char, "UNKNOWN").split()[0]


def _get_alphabet(char: str) -> str:
    """Return the predefined letters for the character's script, falling back to nearby letters in that script."""
    if (script := script_of(char)) in _CONSONANTS_AND_VOWELS:
        return "".join(_CONSONANTS_AND_VOWELS[script])
    nearby_chars = map(chr, range(max(0, ord(char) - 32), ord(char) + 32))
    return (
        "".join(
            c
            for c in nearby_chars
            if c.isalpha() and c == c.lower() and script_of(c) == script
        )
        or char
    )


def _scramble(value: str, choose: ChoiceFn) -> str:
    """Replace digits with pseudorandom digits and letters with letters of the same script. Keep other characters."""
    return "".join(
        (
            choose(string.digits)
            if char.isdecimal()
            else choose(_get_alphabet(char)) if char.isalpha() else char
        )
        for char in value
    )


def _compress_ipv6(address: str, mention: str) -> str:
    """Compress a full IPv6 address the same way as the mention, unless that would change its value."""
    groups = [int(group, 16) for group in address.split(":")]
    head, separator, tail = mention.partition("::")
    head_groups = head.split(":")
    tail_groups = tail.split(":") if tail else []

    def format_groups(values: list[int], templates: list[str]) -> str:
        return ":".join(
            f"{value:0{len(template)}x}" for value, template in zip(values, templates)
        )

    compressed = (
        format_groups(groups, head_groups)
        + separator
        + format_groups(groups[len(groups) - len(tail_groups) :], tail_groups)
    )
    return compressed if IPv6Address(compressed) == IPv6Address(address) else address


def _generate_street_address(
    address: str, choose_house: ChoiceFn, choose_name: ChoiceFn
) -> str:
    """Replace the house number and street name, preserving their lengths and the street type."""

    def replace_part(match: re.Match) -> str:
        if match["house"]:
            return choose_house("123456789") + _scramble(
                match["house"][1:], choose_house
            )
        if match["name"]:
            alphabets = (
                _CONSONANTS_AND_VOWELS.get(script_of(match["name"][0]))
                or (_get_alphabet(match["name"][0]),) * 2
            )
            return (
                "".join(
                    choose_name(alphabets[pos % 2]) for pos in range(len(match["name"]))
                )
                + match["kind"]
            )
        return match[0]

    return _STREET_PART.sub(replace_part, address)


def _generate_name_stem(name: str, choose: ChoiceFn, attempt: int) -> str:
    """Generate a stem in the name's script for each hyphen-separated part. Repeated collisions lengthen the result."""
    if script_of(name[0]) not in _CONSONANTS_AND_VOWELS:
        return _scramble(name + name[0] * (attempt // 2), choose)
    consonants, vowels = _CONSONANTS_AND_VOWELS[script_of(name[0])]
    alphabets = [consonants, vowels] * (2 + attempt // 2) + [consonants]
    return "-".join("".join(map(choose, alphabets)) for _ in name.split("-"))


def _luhn_sum(digits: str) -> int:
    return sum(
        sum(divmod(int(digit) * (1 + pos % 2), 10))
        for pos, digit in enumerate(reversed(digits))
    )
