"""Detect PII in text: numbers and addresses by regex, and person names by a title or a known given name."""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

# Common given names in Latin, Cyrillic and Greek scripts.
GIVEN_NAMES = {
    "female": """Aisha Alice Amélie Anna Barbara Camille Carmen Chloé Claire Elena Elizabeth Emily Emma Fatima Giulia
        Hannah Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria María Marie Mary Monika
        Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula
        Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна
        Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία""".split(),
    "male": """Ahmed Andrew Antonio Bob Carlos Charles Daniel David Diego François George Giovanni Hans Hiroshi Jacques
        James Javier John José Joseph Juan Jürgen Klaus Luis Marco Matthew Michael Miguel Mohammed Paul Peter Pierre
        Rahul Richard Robert Stefan Steven Thomas William Wolfgang
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей
        Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης""".split(),
}
# Honorifics, keyed by the gender they imply.
TITLES = {
    "female": "Frau Madame Miss Mlle Mme Mrs Mrs. Ms Ms. Señora Sra. Госпожа госпожа Κυρία κυρία".split(),
    "male": "Herr Monsieur Mr Mr. Señor Sir Sr. Господин господин Κύριος κύριος".split(),
    "unknown": "Dr Dr. Prof. Professor".split(),
}

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
# When matches overlap, the entity type listed first takes precedence.
_ENTITY_PATTERNS = {
    "email": regex.compile(r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]++\.)+\p{L}{2,}+"),
    "iban": re.compile(
        r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", re.ASCII
    ),
    "ipv6": re.compile(
        r"(?<![\w:])[0-9A-Fa-f]{4}:(?:[0-9A-Fa-f]{0,4}:){1,6}[0-9A-Fa-f]{1,4}(?!\w|:\w)",
        re.ASCII,
    ),
    "ipv4": re.compile(
        rf"(?<!\w)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.\d)", re.ASCII
    ),
    "ssn": re.compile(r"(?<![\w-])\d{3}-\d\d-\d{4}(?!\w|-\d)", re.ASCII),
    "card": re.compile(
        r"(?<![\w+])(?<!\d[.,])(?:\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5}))(?!\w|[.,]\d)",
        re.ASCII,
    ),
    "phone": re.compile(
        r"(?<![\w+])(?:(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?\d{3}[ .-]|\d{3}([ .-])\d{3}(?:\1|-))\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12})(?!\w)",
        re.ASCII,
    ),
}
_DIGIT_OR_AT = re.compile("[0-9@]")
_GENDER_BY_NAME = {
    name: gender for gender, names in GIVEN_NAMES.items() for name in names
}
_GENDER_BY_TITLE = {
    title: gender for gender, titles in TITLES.items() for title in titles
}
_CUE = re.compile(
    f"(?:{'|'.join(map(re.escape, [*_GENDER_BY_NAME, *_GENDER_BY_TITLE]))})(?= )"
)
_NAME = r"(?:\p{Lu}'|Ma?c)?\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?(?!\w)"
_NAMES_AFTER_CUE = regex.compile(rf"(?: \p{{Lu}}\.)* ({_NAME})(?: ({_NAME}))?")
_CAPITALISED = regex.compile(r"(?<!\w)(?:\p{Lu}')?\p{Lu}\p{L}+(?:-\p{Lu}\p{L}+)?(?!\w)")


class Mention(NamedTuple):
    """An entity span in code point offsets. All surface forms of an entity share the same ``kind`` and ``value``."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(text: str) -> list[Mention]:
    """Return the non-overlapping mentions in a complete text, sorted by position."""
    mentions, covered = [], bytearray(len(text))
    for mention in (*_find_pattern_mentions(text), *_find_person_mentions(text)):
        if not any(covered[mention.start : mention.end]):
            covered[mention.start : mention.end] = b"\1" * (mention.end - mention.start)
            mentions.append(mention)
    return sorted(mentions)


def luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    for kind, pattern in _ENTITY_PATTERNS.items() if _DIGIT_OR_AT.search(text) else ():
        for match in pattern.finditer(text):
            if value := _canonicalize(kind, match[0]):
                yield Mention(*match.span(), kind, value)


def _canonicalize(kind: str, raw_value: str) -> str | None:
    """Return the normalized value, or None if invalid. 16-digit cards skip validation so mistyped ones still match."""
    digits = "".join(filter(str.isdigit, raw_value))
    match kind:
        case "email":
            return raw_value.lower()
        case "iban":
            return (
                iban
                if iban_remainder(iban := raw_value.replace(" ", "")) == 1
                else None
            )
        case "ipv6":
            try:
                return ipaddress.IPv6Address(raw_value).compressed
            except ValueError:
                return None
        case "ipv4":
            return ".".join(str(int(octet)) for octet in raw_value.split("."))
        case "card":
            return (
                digits
                if len(digits) == 16
                or (digits[0] in "23456" and not luhn_remainder(digits))
                else None
            )
        case "phone":
            return "+" + (digits if raw_value[0] == "+" else digits.rjust(11, "1"))
    return digits


def _find_person_mentions(text: str) -> Iterator[Mention]:
    """Detect names that start with a title or known given name, then yield every occurrence of each name part."""
    kind_by_name = {}
    for cue in _CUE.finditer(text):
        name_match = _NAMES_AFTER_CUE.match(text, cue.end())
        if not name_match or text[max(cue.start() - 1, 0) : cue.start()].isalnum():
            continue
        parts = [
            part
            for part in (cue[0], *name_match.groups())
            if part and not _is_title(part)
        ]
        gender = _GENDER_BY_TITLE.get(cue[0]) or _GENDER_BY_NAME[cue[0]]
        for part in parts:
            is_given = part in _GENDER_BY_NAME or part != parts[-1]
            kind_by_name.setdefault(
                part.lower(),
                (
                    f"{_GENDER_BY_NAME.get(part, gender)}_name"
                    if is_given
                    else "family_name"
                ),
            )
    for word in _CAPITALISED.finditer(text) if kind_by_name else ():
        if kind := kind_by_name.get(word[0].lower()):
            yield Mention(*word.span(), kind, word[0].lower())


def _is_title(word: str) -> bool:
    return word in _GENDER_BY_TITLE or f"{word}." in _GENDER_BY_TITLE
