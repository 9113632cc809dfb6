"""PII candidate extraction and noisy labelling functions for weak supervision.

*Base* spans have a fixed format and are always treated as PII. *Candidates* are extracted for high recall; labelers
then vote on each using regular expressions, gazetteers and the preceding words. All patterns run in linear time.
"""

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARACTERS = 48
_CONTEXT_WORDS = 4


class Span(NamedTuple):
    """An entity span. Offsets are zero-based code points, with an exclusive end."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Return the valid leftmost matches of each base entity type. Invalid matches are dropped, not shortened."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by matching the domain and extending left; searching from the left is quadratic on long words."""
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARACTERS)
        )
        min_start = domain.start() + 1
        if start < domain.start():
            min_start = domain.end()
            yield Span("email", start, domain.end())


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    """Check for a valid card number length and Luhn check digit."""
    digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= sum(map(str.isdigit, value)) <= 15


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        compact[:2].isalpha()
        and int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
        == 1
    )


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


@dataclass(frozen=True)
class EntityType:
    """A candidate entity type. The ``proposal`` regex must work in RE2 and Python; a capture group narrows the span."""

    name: str
    proposal: str
    cues: frozenset[str]
    strict_form: str | None = None
    gazetteer: frozenset[str] = frozenset()
    prefixes: tuple[str, ...] = ()
    checksum: Callable[[str], bool] | None = None


_CAPITALISED = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}"
_TITLE = r"(?:Mrs|Mr|Ms|Dr|Prof|Mme|Sra|Sr)\."

# Gazetteers and context cues cover English, German, French and Spanish. Prefixes identify well-known access keys.
ENTITY_TYPES = (
    EntityType(
        "secret",
        r"""\b[A-Za-z_]{3,24} ?[=:] ?["']?([A-Za-z_+/!#$%&*-]{0,64}[0-9][A-Za-z0-9_+/-]{3,})"""
        r"|\b([A-Z0-9]{20,}|[A-Za-z_-]{0,64}[0-9][A-Za-z0-9_-]{15,})",
        _words(
            "apikey bearer clave contraseña key passe passwd password passwort pwd secret token"
        ),
        strict_form=r"AKIA[A-Z0-9]{16}|gh[pousr]_\w{36,}|xox[abprs]-[\w-]{10,}|sk[-_][\w-]{20,}",
        prefixes=("AKIA", "gho_", "ghp_", "ghs_", "sk-", "sk_live_", "xoxb-", "xoxp-"),
    ),
    EntityType(
        "mailbox",
        r"\b[A-Za-z0-9._-]{1,64}(?: at | ?[\[(]at[\])] ?)[A-Za-z0-9-]{1,63}"
        r"(?:(?: dot | ?[\[(]dot[\])] ?)[A-Za-z]{2,24}){1,4}\b",
        _words("contact correo courriel email mail reach write"),
        strict_form=r".*\b(?:com|de|edu|es|fr|gov|net|org|uk)",
        gazetteer=_words("gmail gmx hotmail icloud outlook proton yahoo"),
    ),
    EntityType(
        "telephone",
        r"\(?\b[0-9]{2,5}\)?[ .-][0-9]{2,4}(?:[ .-][0-9]{2,4}){1,3}\b",
        _words(
            "call cell fax mobile móvil phone portable tel telefon telephone teléfono téléphone"
        ),
        strict_form=r"\(?\d{3}\)?[ .-]\d{3}[.-]\d{4}|0\d(?:[ .]\d\d){4}",
    ),
    EntityType(
        "ssn",
        r"\b[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}\b",
        _words("security ssn taxpayer"),
        strict_form=r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
    ),
    EntityType(
        "account",
        r"\b(?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?|[0-9]{8,19})\b",
        _words("account card carte compte cuenta iban konto passport tarjeta"),
        checksum=_is_iban,
    ),
    EntityType(
        "birthday",
        r"\b(?:[0-9]{1,2}[./][0-9]{1,2}[./](?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2})\b",
        _words(
            "birth birthday born dob geboren geburtsdatum nacida nacido nacimiento naissance né née"
        ),
    ),
    EntityType(
        "address",
        rf"\b[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}",
        _words("address adresse dirección habite lives resides vive wohnt"),
        gazetteer=_words(
            "ave avenida avenue boulevard calle drive lane road rue straße street way weg"
        ),
    ),
    EntityType(
        "name",
        rf"(?:{_TITLE}|{_CAPITALISED})(?: {_CAPITALISED}){{1,3}}",
        _words(
            "appelle dear heiße llamo name named nom nombre patient regards signed sincerely"
        ),
        strict_form=rf"{_TITLE} .*",
        gazetteer=_words(
            "alice anna antonio barbara carlos carmen david elizabeth emma hans james jean jennifer john josé juan "
            "klaus laura linda maria marie mary maría michael patricia paul peter pierre robert sarah sophie susan "
            "thomas ursula william wolfgang "
            "bernard davis dubois fernández fischer garcia garcía gonzález johnson jones lópez martin miller müller "
            "rodríguez schmidt schneider smith williams wilson"
        ),
    ),
)

# Words that mark a span as an institution, a place or a published work, and context cues for non-PII numbers.
_PUBLIC_WORDS = _words(
    "airport bank city college commons company corporation foundation hospital inc institute licence license ltd "
    "museum public republic school software states university"
)
_NON_PII_CUES = _words(
    "build checksum commit digest hash invoice isbn order release serial sha sku ticket version"
)


@dataclass(frozen=True)
class Candidate:
    """A candidate span with its matched text and preceding context."""

    kind: EntityType
    span: Span
    value: str
    before: str

    @property
    def words(self) -> list[str]:
        return _WORD.findall(self.value.lower())

    @property
    def context(self) -> list[str]:
        return _WORD.findall(self.before.lower())[-_CONTEXT_WORDS:]


def find_candidates(text: str, kind: EntityType) -> Iterator[Candidate]:
    for match in re.finditer(kind.proposal, text, re.ASCII):
        start, end = match.span(match.lastindex or 0)
        left_context = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
        yield Candidate(
            kind, Span(kind.name, start, end), text[start:end], left_context
        )


class Labeler(NamedTuple):
    """A labelling function that either votes for one fixed class or abstains."""

    name: str
    votes_personal: bool
    fires: Callable[[Candidate], object]


def _is_placeholder(candidate: Candidate) -> bool:
    """Check whether the value repeats a word or uses only one alphanumeric character, as in ``000-00-0000``."""
    words = list(filter(str.isalpha, candidate.value.split()))
    return (
        len(set(words)) < len(words)
        or len(set(filter(str.isalnum, candidate.value))) < 2
    )


def _matches_prefix_or_gazetteer(candidate: Candidate) -> bool:
    kind = candidate.kind
    return candidate.value.startswith(kind.prefixes) or not kind.gazetteer.isdisjoint(
        candidate.words
    )


LABELERS = (
    Labeler(
        "strict form",
        True,
        lambda c: c.kind.strict_form and re.fullmatch(c.kind.strict_form, c.value),
    ),
    Labeler("checksum", True, lambda c: c.kind.checksum and c.kind.checksum(c.value)),
    Labeler("filler", False, _is_placeholder),
    Labeler("personal gazetteer", True, _matches_prefix_or_gazetteer),
    Labeler("public gazetteer", False, lambda c: _PUBLIC_WORDS.intersection(c.words)),
    Labeler("personal context", True, lambda c: c.kind.cues.intersection(c.context)),
    Labeler(
        "impersonal context", False, lambda c: _NON_PII_CUES.intersection(c.context)
    ),
)

# Binary span features that the classifier uses in addition to the labeler votes.
FEATURE_FUNCTIONS: tuple[Callable[[Candidate], object], ...] = (
    lambda c: len(c.value) >= 16,
    lambda c: c.value.isalnum(),
    lambda c: c.words and any(map(str.isdigit, c.value)),
    lambda c: c.before.rstrip(" \"'").endswith(("=", ":")),
    lambda c: c.before.rstrip(" ")[-1:] in ".!?\n",
)


def compute_feature_bits(candidate: Candidate) -> int:
    """Return a bitmask with one bit per labeler, followed by one per feature function."""
    predicates = (*(labeler.fires for labeler in LABELERS), *FEATURE_FUNCTIONS)
    return sum(
        1 << bit for bit, predicate in enumerate(predicates) if predicate(candidate)
    )
