"""PII type definitions: candidate patterns and the evidence used to accept or reject a match."""

from __future__ import annotations

import ipaddress
from collections.abc import Callable
from dataclasses import dataclass

import regex

# Common given names and family names in English, German, French and Spanish.
_GIVEN_NAMES = """
Alice Amanda Andrew Anna Anthony Antonio Barbara Bob Brian Camille Carlos Carmen Charles Christopher
Claire Daniel David Elizabeth Emily Emma Francisco François George Hannah Hans Helen Isabel Jacques
James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Kevin Klaus Laura
Linda Lisa Louis Lucía Lukas Manuel Margaret Maria María Marie Mary Matthew Michael Michel Miguel
Monika Nancy Nathalie Olivia Patricia Paul Pedro Peter Pierre Richard Robert Sabine Sarah Sophie
Stefan Steven Susan Thomas Ursula William Wolfgang
""".split()
_FAMILY_NAMES = """
Anderson Becker Bernard Brown Clark Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García
González Harris Hoffmann Jackson Johnson Jones Lefebvre Leroy Lewis López Martin Martinez Martínez
Meyer Miller Moore Moreau Müller Pérez Robinson Rodriguez Rodríguez Sánchez Schmidt Schneider Schulz
Smith Taylor Thompson Wagner Walker Weber Williams Wilson
""".split()
_MONTHS = "January February March April May June July August September October November December"
_MONTH = f"(?:{_MONTHS.replace(' ', '|')})"
_STREET = "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Drive|Court|Way"
_MANY_DIGITS = r"[0-9](?:[ )./-]{0,2}[0-9]){7}"
_MAILBOX = "[A-Za-z0-9._%+-]"
_AT, _DOT = (rf"(?: ?[\[(]{word}[\])] ?| {word} )" for word in ("(?i:at)", "(?i:dot)"))
_KEY_NAME = (
    "(?i:password|passwd|passwort|pwd|secret|token|api[_ -]?key|access[_ -]?key)"
)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one PII type.

    Attributes:
        trigger: Cheap RE2 prefilter that matches every text containing a candidate.
        pattern: Regex that finds candidates. A group named ``value`` narrows the span.
        is_base: If True, a candidate that passes ``check`` is PII regardless of labeler votes.
        check: Validator that returns whether a value is well formed, or None if inconclusive.
        strict: Regex that fully matches values in an unambiguous format.
        listed: Regex that detects a gazetteer entry for this type within a value.
        public: Regex that detects values known not to be personal.
        cue: Regex that detects a context keyword for this type just before a value.
    """

    name: str
    trigger: str
    pattern: str
    is_base: bool = False
    check: Callable[[str], bool | None] | None = None
    strict: str | None = None
    listed: str | None = None
    public: str | None = None
    cue: str | None = None


def _digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_digits(value)) <= 15


def _is_ipv6(value: str) -> bool:
    try:
        return int(ipaddress.IPv6Address(value)) >= 1 << 125
    except ValueError:
        return False


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _may_be_social_security(value: str) -> bool | None:
    return False if regex.match(r"000|666|9|...\D?00|.*0000$", value) else None


def _may_be_secret(value: str) -> bool | None:
    return False if value.rstrip(".").isalpha() and value[1:].islower() else None


_MAIL_CUE = r"(?i)\b(?:e-?mail|contact|write to|courriel|correo)\b"
_NETWORK_CUE = r"(?i)\b(?:ip|host|client|address|login from)\b"
_PHONE_CUE = (
    r"(?i)\b(?:call|phone|tel|telephone|mobile|fax|telefon|téléphone|teléfono)\b"
)

# Base types come first. Their lookbehinds keep the search linear without changing the matches.
KINDS = (
    PiiKind(
        "email",
        "@",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_base=True,
        strict=r".+\.[A-Za-z]{2,}",
        listed=r"(?i)@(?:gmail|outlook|hotmail|yahoo|icloud|proton|gmx|web|orange)\.",
        public=r"(?i)^(?:info|support|sales|no-?reply|admin|webmaster)@",
        cue=_MAIL_CUE,
    ),
    PiiKind(
        "ip",
        r"[0-9](\.[0-9]+){3}",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        is_base=True,
        check=_is_ip,
        public=r"^(?:0|127|255)\.",
        cue=_NETWORK_CUE,
    ),
    PiiKind(
        "card",
        _MANY_DIGITS,
        r"[0-9](?:[ -]?[0-9]){12,}+",
        is_base=True,
        check=_is_card,
        strict=r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}",
        listed=r"^(?:4|5[1-5]|3[47]|6011)(?=(?:[ -]?\d){12,15}$)",
        cue=r"(?i)\b(?:card|visa|mastercard|amex|karte|carte|tarjeta)\b",
    ),
    PiiKind(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        is_base=True,
        check=_is_phone,
        listed=r"^\+(?:1|33|34|39|41|43|44|49|52|61|81|86|91)[ (.-]",
        cue=_PHONE_CUE,
    ),
    PiiKind(
        "spelled_email",
        r"(?i)[\[( ]dot[\]) ]|[\[(]at[\])]| at \S+\.",
        rf"(?<![\w.+-])[\w.+-]{{1,64}}+{_AT}[\w-]++(?:(?:{_DOT}|\.)[\w-]++){{1,4}}",
        strict=r".+[\[(](?i:at)[\])].+",
        listed=r"(?i)\bdot\W+(?:com|org|net|edu)$",
        cue=_MAIL_CUE,
    ),
    PiiKind(
        "ipv6",
        "[0-9A-Fa-f]{4}:",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        check=_is_ipv6,
        public="(?i)^(?:fe80|ff0)",
        cue=_NETWORK_CUE,
    ),
    PiiKind(
        "local_phone",
        _MANY_DIGITS,
        r"(?<![\w+])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)[0-9](?:[ .-]?[0-9]){5,8}(?![0-9])",
        strict=r"\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}([.-])\d{3}\1\d{4}|0\d(?:[ .]\d\d){4}",
        public=r"^\(?8(?:00|88|77|66)\b",
        cue=_PHONE_CUE,
    ),
    PiiKind(
        "social_security",
        _MANY_DIGITS,
        r"\b[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}\b",
        check=_may_be_social_security,
        strict=r"\d{3}-\d\d-\d{4}",
        cue=r"(?i)\b(?:ssn|social security)\b",
    ),
    PiiKind(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        check=_is_iban,
        cue=r"(?i)\b(?:iban|account|konto|compte|cuenta)\b",
    ),
    PiiKind(
        "secret",
        rf"""(?:{_KEY_NAME}|(?i:key))["']? ?[:=]|[0-9_][\w-]{{9}}|[\w-]{{9}}[0-9_]|AKIA""",
        rf"""{_KEY_NAME}["']? ?[:=] ?["']?(?P<value>[^\s"',;]{{6,}}+)"""
        r"|(?<![\w-])(?=[A-Za-z-]*+[0-9_]|AKIA)(?P<value>[A-Za-z0-9_-]{20,}+)",
        check=_may_be_secret,
        listed="^(?:AKIA|ASIA|AIza|gh[opsu]_|glpat-|sk[-_]|xox[abp]-|eyJ)",
        cue=rf"""(?:{_KEY_NAME}["']?(?: ?[:=]| is)?|Bearer) ?["']?$""",
    ),
    PiiKind(
        "birth_date",
        f"[0-9][./-][0-9]+[./-][0-9]|{_MONTH} [0-9]",
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}"
        rf"|(?:[0-9]{{1,2}} {_MONTH}|{_MONTH} [0-9]{{1,2}},) [0-9]{{4}})\b",
        cue=r"(?i)\b(?:born|birth|birthday|dob|geboren|née? le|nacid[oa])\b\D{0,12}$",
    ),
    PiiKind(
        "address",
        rf" (?:{_STREET})\b|(?:straße|strasse|weg|platz|gasse) [0-9]",
        rf"\b[0-9]{{1,5}} (?:\p{{Lu}}\p{{Ll}}++ ){{1,3}}(?:{_STREET})\b"
        r"|\b\p{Lu}\p{Ll}{2,30}(?:straße|strasse|weg|platz|gasse) [0-9]{1,4}\b",
        listed=r"(?:Street|Avenue|Road|Boulevard|Lane)$|stra(?:ß|ss)e",
        cue=r"(?i)\b(?:address|lives? at|ship to|adresse|wohnt)\b",
    ),
    PiiKind(
        "name",
        r"\p{Lu}\p{Ll}+ \p{Lu}",
        r"\b(?=(?P<value>\p{Lu}\p{Ll}++(?: \p{Lu}\.)? \p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?))\w",
        listed=rf"^(?:{'|'.join(_GIVEN_NAMES)}) | (?:{'|'.join(_FAMILY_NAMES)})$",
        public=rf"\b(?:The|Saint|San|University|College|Institute|Foundation|Inc|Ltd|{_STREET})\b",
        cue=r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra?|Dear|[Nn]ame is|[Nn]ame:)\.? $",
    ),
)
