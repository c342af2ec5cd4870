"""Generate deterministic surrogates from a secret key, preserving each entity's kind, gender, script and format."""

import hmac
import random
import string
import unicodedata

from cardsieve.llm.entities import GIVEN_NAMES, iban_remainder, luhn_remainder

# Per script: consonants, vowels, and typical female and male name suffixes.
SCRIPTS = {
    "LATIN": ("bcdfghjklmnprstvwz", "aeiou", "a", "on"),
    "CYRILLIC": ("бвгдзклмнпрстфхш", "аеиоу", "а", "ил"),
    "GREEK": ("βγδζθκλμνπρτφχ", "αεηιοω", "α", "ος"),
}
# Gender-specific family name suffixes.
GENDERED_ENDINGS = (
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
)
# After this many collisions, assume the format's value space is nearly exhausted and allow longer surrogates.
MAX_STRICT_ATTEMPTS = 4


def generate_surrogate(secret: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a surrogate for a canonical ``value``, reseeded per ``attempt`` and untraceable without ``secret``."""
    rng = random.Random(
        hmac.digest(secret, f"{kind}\n{attempt}\n{value}".encode(), "sha256")
    )
    extra_attempts = max(0, attempt - MAX_STRICT_ATTEMPTS + 1)
    match kind:
        case "email":
            address, _, tld = value.rpartition(".")
            return (
                f"{_randomize_characters('ba' * extra_attempts + address, rng)}.{tld}"
            )
        case "iban":
            account = _randomize_characters(value[4:].lower(), rng).upper()
            return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02d}{account}"
        case "ipv4":
            octet_ranges = [
                range(1, 224) if extra_attempts else _same_length_octets(octet)
                for octet in value.split(".")
            ]
            return ".".join(
                str(rng.choice(octet_range)) for octet_range in octet_ranges
            )
        case "ipv6":
            return "".join(
                digit if digit in ":0" else rng.choice("123456789abcdef")
                for digit in value
            )
        case "ssn":
            return f"{rng.randint(1, 665):03d}{rng.randint(1, 99):02d}{rng.randint(1, 9999):04d}"
        case "card":
            payload = value[0] + _randomize_characters(value[1:-1], rng)
            return f"{payload}{-luhn_remainder(payload + '0') % 10}"
        case "phone":
            prefix_len = 2 if value[1] in "17" else 3
            return (
                value[:prefix_len]
                + rng.choice("23456789")
                + _randomize_characters(value[prefix_len + 1 :], rng)
            )
    return _name(kind.removesuffix("_name"), value, attempt, rng)


def apply_original_format(kind: str, surrogate: str, original: str) -> str:
    """Format a surrogate to match the separators and letter case of the original mention."""
    if kind in ("iban", "ssn", "card", "phone"):
        characters = reversed(surrogate)
        return "".join(
            next(characters) if char.isalnum() else char for char in reversed(original)
        )[::-1]
    if original.isupper():
        return surrogate.upper()
    if kind.endswith("_name"):
        return surrogate.title()
    return "".join(
        new.upper() if old.isupper() else new
        for new, old in zip(surrogate, original.ljust(len(surrogate)))
    )


def _get_script(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]


def _randomize_characters(text: str, rng: random.Random) -> str:
    """Replace each digit with a random digit, and each letter with a random vowel or consonant of the same script."""

    def replace_character(character: str) -> str:
        if not character.isalpha():
            return rng.choice(string.digits) if character.isdigit() else character
        if (script := _get_script(character)) in SCRIPTS:
            consonants, vowels = SCRIPTS[script][:2]
            return rng.choice(
                vowels
                if unicodedata.normalize("NFD", character)[0] in vowels
                else consonants
            )
        block = map(chr, range(ord(character) & ~0x7F, (ord(character) | 0x7F) + 1))
        return rng.choice(
            [
                letter
                for letter in block
                if letter.isalpha() and _get_script(letter) == script
            ]
        ).lower()

    return "".join(map(replace_character, text))


def _same_length_octets(octet: str) -> range:
    return range(10 ** (len(octet) - 1), min(10 ** len(octet), 224))


def _name(gender: str, value: str, attempt: int, rng: random.Random) -> str:
    """Generate a name. Real given names are limited, so later attempts and all family names use random syllables."""
    script = _get_script(value[0])
    given_names = [
        name for name in GIVEN_NAMES.get(gender, ()) if _get_script(name[0]) == script
    ]
    if given_names and attempt < MAX_STRICT_ATTEMPTS // 2:
        return rng.choice(given_names).lower()
    if script not in SCRIPTS:
        return _randomize_characters(
            value + value[0] * (attempt // MAX_STRICT_ATTEMPTS), rng
        )
    consonants, vowels, female_suffix, male_suffix = SCRIPTS[script]

    def generate_name_part(part: str) -> str:
        suffix = next(
            (ending for ending in GENDERED_ENDINGS if part.endswith(ending)), ""
        )
        n_syllables = (
            max(2, (len(part) - len(suffix)) // 2) + attempt // MAX_STRICT_ATTEMPTS
        )
        stem = "".join(
            rng.choice(consonants) + rng.choice(vowels) for _ in range(n_syllables)
        )
        return (
            stem
            + rng.choice(consonants)
            + {"female": female_suffix, "male": male_suffix}.get(gender, suffix)
        )

    return "-".join(map(generate_name_part, value.split("-")))
