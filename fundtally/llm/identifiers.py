"""Linear-time detection of email addresses, IP addresses, card numbers, phone numbers and secrets in text."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class IdentifierKind:
    """A type of PII, detected as matches of ``pattern`` that capture the group ``found`` and pass ``accepts``.

    Only texts that match the RE2 prefilter ``hint`` are searched. Matches that ``normalise`` to the same
    string are the same entity. ``masked`` is the group whose span is reported, by default the whole match.
    """

    name: str
    hint: str
    pattern: re.Pattern
    accepts: Callable[[str], bool] = bool
    normalise: Callable[[str], str] = str.lower
    masked: int | str = 0

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end of the leftmost non-overlapping matches. Rejected matches are not rescanned."""
        matches = (match for match in self.pattern.finditer(text) if match["found"])
        return (
            match.span(self.masked)
            for match in matches
            if self.accepts(match[self.masked])
        )


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _is_ip_address(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_card_number(text: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(text))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(text: str) -> bool:
    return 8 <= len(_extract_digits(text)) <= 15


def _is_not_plain_word(text: str) -> bool:
    return not (text.isalpha() and text[1:].islower())


# A match that fails at the start of a character run would fail at every later offset, so the first two patterns consume the run.
EMAIL_PATTERN = re.compile(
    r"(?P<found>[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
)
IP_PATTERN = re.compile(r"[0-9]++(?P<found>\.[0-9]++\.[0-9]++\.[0-9]+)?")
CARD_PATTERN = re.compile(r"(?P<found>[0-9](?:[\x20-]?[0-9])++)")
PHONE_PATTERN = re.compile(r"(?P<found>\+[0-9][\x20().0-9-]+[0-9])")

PII_KINDS = (
    IdentifierKind("email", "@", EMAIL_PATTERN),
    IdentifierKind("ip", r"\.[0-9]", IP_PATTERN, _is_ip_address),
    IdentifierKind(
        "card", "[0-9][ -]?[0-9]", CARD_PATTERN, _is_card_number, _extract_digits
    ),
    IdentifierKind(
        "phone", r"\+[0-9]", PHONE_PATTERN, _is_phone_number, _extract_digits
    ),
)

# A secret is a long value that is assigned to a credential-like name or starts with a well-known API key prefix.
SECRET_ASSIGNMENT_PATTERN = (
    r"""(?i:key|secret|token|password|passwd)["']?[ \t]*[:=][ \t]*["']?"""
)
KEY_PREFIX_PATTERN = r"AKIA|gh[opsur]_|xox[abps]-"
SECRET_PATTERN = re.compile(
    rf"(?:{SECRET_ASSIGNMENT_PATTERN}|\b(?={KEY_PREFIX_PATTERN}))(?P<found>[\w+/=-]{{16,}}+(?:\.[\w+/=-]++)*+)",
    re.ASCII,
)
ALL_KINDS = (
    *PII_KINDS,
    IdentifierKind(
        "secret",
        f"{SECRET_ASSIGNMENT_PATTERN}|{KEY_PREFIX_PATTERN}",
        SECRET_PATTERN,
        _is_not_plain_word,
        str,
        "found",
    ),
)
