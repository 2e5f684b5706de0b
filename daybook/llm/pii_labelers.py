"""PII detection rules: deterministic matchers, candidate generation and labeling functions."""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

YES, ABSTAIN, NO = 1, 0, -1

BASE_KINDS = ("email", "ip", "card", "phone")

_EMAIL_RE = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehinds do not affect matches. They avoid rescanning a run that already failed to match.
_NEXT_EMAIL_RE = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL_RE.pattern)
_IP_RE = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_RE = re.compile(r"[0-9]")

_AT_PATTERN = r"(?:@| ?[\[({]at[\])}] ?| at )"
_DOT_PATTERN = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_CAPITALISED_WORD_PATTERN = r"[A-ZÀ-Þ][a-zß-ÿ]{1,24}+"
_CONTEXT_CHARACTERS = 40
_WORD_RE = re.compile(r"[^\W\d_]+")


class PiiKind(NamedTuple):
    """A PII category with a loose candidate pattern, an optional strict pattern and cue words."""

    loose: re.Pattern
    strict: re.Pattern | None
    cues: frozenset[str]


def _compile_kind(loose: str, strict: str | None, cues: str) -> PiiKind:
    return PiiKind(
        re.compile(loose), strict and re.compile(strict), frozenset(cues.split())
    )


# When candidates overlap, the kind listed first takes precedence.
PII_KINDS = {
    "contact": _compile_kind(
        rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT_PATTERN}[\w-]{{1,63}}+(?:{_DOT_PATTERN}[\w-]{{1,63}}+){{1,8}}",
        r"(?i).+(?:@.+\.|[\[({]at\W.+\W|dot\W+)[a-z]{2,24}",
        "contact correo courriel email mail reach write",
    ),
    "network": _compile_kind(
        r"(?<![\w.:])(?:\d{1,4}(?:\.\d{1,4}){3}|(?:[0-9A-Fa-f]{0,4}:){3,7}[0-9A-Fa-f]{1,4})\b",
        r"\d{1,3}(?:\.\d{1,3}){3}|\w\w(?::\w\w){5}|\w{4}:.*",
        "address client host ip ipv mac server",
    ),
    "account": _compile_kind(
        r"\b(?:[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?|\d(?:[ -]?\d){12,18})\b",
        r"[A-Z]{2}.+|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})",
        "account amex card carte credit cuenta iban karte konto mastercard tarjeta visa",
    ),
    "identity": _compile_kind(
        r"(?<![\w-])(?:\d{3}[- ]?\d\d[- ]?\d{4}|[A-Z]{1,2}\d{6,8}[A-Z]?)(?![\w-])",
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
        "ausweis dni insurance passport security ssn taxpayer",
    ),
    "telephone": _compile_kind(
        r"(?<![\w+.-])\+?\(?\d(?:[ ().-]{0,2}\d){6,14}\b",
        r"\+[1-9].{8,}|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|0\d(?:[ .]\d\d){4}",
        "call cell fax mobile phone tel telefon telephone teléfono téléphone",
    ),
    "secret": _compile_kind(
        r"(?<![\w-])(?=[A-Za-z_-]{0,127}\d)(?=[\d_-]{0,127}[A-Za-z])[\w-]{20,128}+(?![\w-])",
        r"AKIA[A-Z0-9]{16}|gh[opsu]_\w{36}|[sr]k_live_\w+|xox[abp]-.+",
        "apikey bearer key password passwort secret token",
    ),
    "address": _compile_kind(
        rf"\b\d{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}\b",
        None,
        "address adresse deliver dirección lives resides ship",
    ),
    "name": _compile_kind(
        rf"{_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN}){{1,3}}\b",
        None,
        "dear dr frau herr madame monsieur mr mrs ms name prof señor señora signed sincerely",
    ),
}

# Gazetteers: common given names and surnames in English, German, French and Spanish; street
# types; email TLDs; API key and card number prefixes; and words that rule out a personal name.
_GIVEN_NAMES = frozenset(
    "alice ana anna antonio barbara bob carlos carmen claire daniel david elizabeth emma hans "
    "james jane jean jennifer john josé juan julia klaus laura linda luis maria marie maría mary "
    "michael paul peter pierre robert sarah sophie susan thomas william".split()
)
_SURNAMES = frozenset(
    "bernard brown davis doe dubois dupont fernández fischer garcia garcía gonzález johnson "
    "jones lópez martin martínez meyer miller moreau müller rodríguez schmidt schneider smith "
    "taylor weber williams wilson".split()
)
_STREET_TYPES = frozenset(
    "ave avenida avenue boulevard calle drive lane rd road rue st street".split()
)
_EMAIL_TLDS = frozenset("com de edu es fr gov info io net org uk".split())
_API_KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "glpat-", "sk-", "sk_", "xox")
_CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011")
_NON_PII_WORDS = frozenset(
    "and bank city college company das de der des die el for general hospital inc la le les "
    "license los new of public saint san street the this und united university".split()
)
_NEGATIVE_CUES = frozenset(
    "build checksum commit hash invoice isbn order page release serial sha sku version".split()
)
# Dates, decimals, numbers with thousands separators, year ranges, ISBNs and UUIDs.
_NON_PII_NUMBER_RE = re.compile(
    r"\d{4}([.-])\d\d?\1\d\d?(?: \d+)?|\d\d?([.-])\d\d?\2\d{4}|\d+\.\d+|\d{1,3}(?: \d{3})+"
    r"|[12]\d{3} ?- ?[12]\d{3}|97[89](?:-?\d){10}|\w{8}(?:-\w{4}){3}-\w{12}"
)


class Candidate(NamedTuple):
    """A candidate PII span with its lowercased words and surrounding context words."""

    kind: str
    start: int
    end: int
    text: str
    words: list[str]
    before: list[str]
    after: list[str]


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Return deterministic matches as (kind, start, end), leftmost and non-overlapping per kind."""
    spans, end = [], 0
    while "@" in text and (
        match := _EMAIL_RE.match(text, end) or _NEXT_EMAIL_RE.search(text, end)
    ):
        spans.append(("email", *match.span()))
        end = match.end()
    if _has_digit(text):
        spans += [
            ("ip", *m.span()) for m in _IP_RE.finditer(text) if _has_valid_octets(m[0])
        ]
        for match in _CARD_RE.finditer(text):
            if 16 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
                digits
            ):
                spans.append(("card", *match.span()))
        for match in _PHONE_RE.finditer(text):
            if 8 <= len(_extract_digits(match[0])) <= 15:
                spans.append(("phone", *match.span()))
    return spans


def candidates(text: str) -> Iterator[Candidate]:
    """Yield a candidate for each match of the loose patterns."""
    may_match = dict.fromkeys(PII_KINDS, _has_digit(text))
    may_match |= {"name": True, "contact": _may_contain_contact(text)}
    for kind in filter(may_match.get, PII_KINDS):
        for match in PII_KINDS[kind].loose.finditer(text):
            start, end = match.span()
            if kind == "name":
                start += _name_start_offset(match[0])
            before = _WORD_RE.findall(
                text[max(0, start - _CONTEXT_CHARACTERS) : start].lower()
            )
            after = _WORD_RE.findall(text[end : end + _CONTEXT_CHARACTERS].lower())
            span_text = text[start:end]
            words = _WORD_RE.findall(span_text.lower())
            yield Candidate(kind, start, end, span_text, words, before[-3:], after[:1])


def strict_format(span: Candidate) -> int:
    """Vote YES if the span matches the strict pattern for its kind."""
    pattern = PII_KINDS[span.kind].strict
    return YES if pattern and pattern.fullmatch(span.text) else ABSTAIN


def other_notation(span: Candidate) -> int:
    """Vote NO if the span is formatted as a date, amount or public identifier."""
    return NO if _NON_PII_NUMBER_RE.fullmatch(span.text) else ABSTAIN


def check_digits(span: Candidate) -> int:
    """Vote YES or NO by validating Luhn and IBAN checksums and non-loopback IP addresses."""
    if span.kind == "account":
        account = re.sub("[ -]", "", span.text)
        if account.isdigit():
            return YES if _passes_luhn(account) else NO
        iban_digits = "".join(str(int(char, 36)) for char in account[4:] + account[:4])
        return YES if int(iban_digits) % 97 == 1 else NO
    if span.kind == "network" and not re.fullmatch(r"\w\w(?::\w\w){5}", span.text):
        try:
            return NO if ipaddress.ip_address(span.text).is_loopback else YES
        except ValueError:
            return NO
    return ABSTAIN


def monotony(span: Candidate) -> int:
    """Vote NO on repeated-character placeholders and on names or addresses that repeat a word."""
    if span.kind in ("name", "address"):
        return NO if len(set(span.words)) < len(span.words) else ABSTAIN
    return NO if len(set(filter(str.isalnum, span.text))) < 2 else ABSTAIN


def known_start(span: Candidate) -> int:
    """Vote YES if the span starts with a known given name, card issuer prefix or API key prefix."""
    has_known_prefix = {
        "name": not _GIVEN_NAMES.isdisjoint(span.words[:1]),
        "account": span.text.startswith(_CARD_PREFIXES),
        "secret": span.text.startswith(_API_KEY_PREFIXES),
    }
    return YES if has_known_prefix.get(span.kind) else ABSTAIN


def known_end(span: Candidate) -> int:
    """Vote YES if the span ends with a known surname, street type or email TLD."""
    suffixes = {"name": _SURNAMES, "address": _STREET_TYPES, "contact": _EMAIL_TLDS}
    return (
        ABSTAIN
        if suffixes.get(span.kind, frozenset()).isdisjoint(span.words[-1:])
        else YES
    )


def impersonal_words(span: Candidate) -> int:
    """Vote NO on names that contain stop words or terms for places and organisations."""
    return (
        NO
        if span.kind == "name" and not _NON_PII_WORDS.isdisjoint(span.words)
        else ABSTAIN
    )


def announced(span: Candidate) -> int:
    """Vote YES if the span follows a cue word for its kind."""
    return ABSTAIN if PII_KINDS[span.kind].cues.isdisjoint(span.before) else YES


def disowned(span: Candidate) -> int:
    """Vote NO if the span follows a negative cue such as "version", "order" or "checksum"."""
    return ABSTAIN if _NEGATIVE_CUES.isdisjoint(span.before[-2:]) else NO


LABELERS = (
    strict_format,
    other_notation,
    check_digits,
    monotony,
    known_start,
    known_end,
    impersonal_words,
    announced,
    disowned,
)


def _name_start_offset(name: str) -> int:
    """Return the character offset at which the name starts in a run of capitalised words."""
    words = name.lower().split(" ")
    for i in range(1, len(words)):
        is_given_name = words[i] in _GIVEN_NAMES and words[0] not in _GIVEN_NAMES
        if (
            words[i - 1] in PII_KINDS["name"].cues
            or is_given_name
            and i < len(words) - 1
        ):
            return len(" ".join(words[:i])) + 1
    return 0


def _may_contain_contact(text: str) -> bool:
    return any(marker in text for marker in ("@", "dot", "DOT", "[", "(", "{"))


def _has_digit(text: str) -> bool:
    return any(digit in text for digit in "0123456789")


def _extract_digits(text: str) -> str:
    return "".join(_DIGIT_RE.findall(text))


def _has_valid_octets(address: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
