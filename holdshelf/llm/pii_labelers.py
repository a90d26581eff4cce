"""PII candidate patterns and the labelers that vote on each candidate.

Patterns use Java regex syntax. They use possessive quantifiers and match only from the start of a
run, which keeps matching time linear and stack depth constant on any input.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    forall,
    length,
    lit,
    regexp_replace,
    sequence,
    split,
    substring,
    when,
)

from holdshelf.llm.spans import let

LABELERS = ("format", "validity", "gazetteer", "cue", "boundary")
TRAITS = ("has_capital", "has_separator", "is_long", "is_assigned", "starts_sentence")

# Common top-level domains, and mailboxes that belong to a role rather than to a person.
TOP_LEVEL_DOMAINS = (
    "au br ca ch cn com de edu es eu fr gov in info io it jp mx net nl org ru uk us"
)
ROLE_MAILBOXES = (
    "abuse admin git info no-reply noreply postmaster root sales support webmaster"
)
# Prefixes of the major card networks, and of non-public IP ranges.
CARD_ISSUERS = "22 23 24 25 26 27 30 34 35 36 37 38 4 51 52 53 54 55 6011 62 65"
RESERVED_NETWORKS = "0. 10. 127. 169.254. 192.168. 255."
# Country calling codes, and toll-free business prefixes.
CALLING_CODES = (
    "1 7 20 27 30 31 32 33 34 39 41 43 44 45 46 47 48 49 52 54 55 61 81 82 86 90 91"
)
TOLL_FREE_CODES = "800 833 844 855 866 877 888"
# Prefixes of some publicly documented access key formats.
KEY_PREFIXES = "AIza AKIA ASIA gho_ ghp_ glpat- sk_live_ xoxb- xoxp-"
# Common English, French, German and Spanish given names.
GIVEN_NAMES = (
    "Alejandro Alice Ana Andreas Andrew Anna Anne Antonio Barbara Camille Carlos Carmen Catherine "
    "Charles Christian Christopher Claire Daniel David Elena Elizabeth Emily Emma Francisco "
    "François Hans Isabel Isabelle Jacques James Jane Javier Jean Jennifer Jessica John Jorge José "
    "Joseph Juan Julia Jürgen Karen Karl Klaus Laura Linda Lisa Lucía Luis Manuel Margaret Maria "
    "María Marie Mary Matthew Michael Michel Miguel Monika Nancy Nathalie Nicolas Olivia Patricia "
    "Paul Peter Petra Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas "
    "Ursula William Wolfgang"
)
# Suffixes of place and organisation names.
PLACE_WORDS = (
    "Airport Avenue Bridge City College Company County Foundation Hall Hospital Inc Institute "
    "Island Library Ltd Museum Park River Road School Square Station Street University"
)
# Context words that precede a phone number, and those that precede a non-personal identifier.
PHONE_CUES = (
    "call cell fax mobile móvil phone tel tél telefon teléfono telephone téléphone"
)
IMPERSONAL_CUES = (
    "build checksum commit digest doi hash invoice isbn md5 order release section serial sha1 "
    "sha256 tracking uuid version"
)


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(map(re.escape, words.split()))})"


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(value: Column) -> Column:
    return length(_digits(value)).between(10, 15)


def _is_card(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            weighted = substring(digits, -position, 1).cast("int") * (2 - position % 2)
            return acc + when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
        return when(length(digits).between(14, 19), checksum % 10 == 0)

    return let(_digits(value), passes_luhn)


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|^...[ -]00|0000$")


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return when(is_negative, -1).when(is_positive, 1).otherwise(0)


@dataclass(frozen=True)
class CandidateFinder:
    """A candidate pattern for one ``kind`` of PII, together with its labeling rules.

    ``pattern`` extracts candidates from texts that match ``trigger``. A candidate should fully
    match ``strict_format`` and pass ``is_valid``. If ``is_certain`` is set, valid candidates are
    accepted regardless of the votes. The gazetteer labeler matches ``listed`` and ``excluded``
    against the candidate, and the cue labeler looks for one of ``cues`` shortly before it.
    """

    kind: str
    pattern: str
    cues: str
    trigger: str = "[0-9]"
    strict_format: str | None = None
    is_valid: Callable[[Column], Column] | None = None
    listed: str | None = None
    excluded: str | None = None
    is_certain: bool = False

    def passes(self, value: Column) -> Column:
        """Return whether a candidate is valid, or true if the finder has no validator."""
        return (
            coalesce(self.is_valid(value), lit(False)) if self.is_valid else lit(True)
        )

    def votes(self, span: Column) -> Column:
        """Return the votes of the ``LABELERS`` on a candidate: 1 for, -1 against, 0 to abstain."""
        value = span["value"]
        before = span["before"]
        after = span["after"]
        always_false = lit(False)

        def matches(pattern: str | None) -> Column:
            return value.rlike(pattern) if pattern else always_false

        def is_preceded_by(cues: str) -> Column:
            return before.rlike(
                rf"(?iu)(?<!\p{{L}}){_regex_alternation(cues)}(?: number| is| at)*\W{{0,4}}\z"
            )

        format_vote = when(matches(rf"^(?:{self.strict_format})\z"), 1).otherwise(-1)
        lacks_boundary = before.rlike(r"[\p{L}\d]\z") | after.rlike(
            r"^(?:[\p{L}\d]|[.,-]\d)"
        )
        return array(
            format_vote if self.strict_format else lit(0),
            when(self.passes(value), 1).otherwise(-1) if self.is_valid else lit(0),
            _vote(matches(self.listed), matches(self.excluded)),
            _vote(is_preceded_by(self.cues), is_preceded_by(IMPERSONAL_CUES)),
            _vote(always_false, lacks_boundary),
        )


def extract_traits(span: Column) -> Column:
    """Return a candidate's ``TRAITS``: binary features for the classifier, unused by labelers."""
    value, before = span["value"], span["before"]
    return array(
        value.rlike(r"\p{Lu}"),
        value.rlike("[ ._-]"),
        length(value) >= 20,
        before.rlike(r"""[:=] ?["']?\z"""),
        before.rlike(r"(?:^|[.!?] |\n)\z"),
    ).cast("array<int>")


_MAILBOX_CHAR_PATTERN = "[A-Za-z0-9._%+-]"
_OCTET_PATTERN = r"(?:0|[1-9]\d{0,2})"
_CARD_FORMAT = r"\d{4}(?:[ -]?\d{4}){3}|\d{4}[ -]?\d{6}[ -]?\d{4,5}"
_CARD_CUES = "amex card carte karte kreditkarte mastercard tarjeta visa"

FINDERS = (
    CandidateFinder(
        "email",
        rf"(?:\G|(?<!{_MAILBOX_CHAR_PATTERN})){_MAILBOX_CHAR_PATTERN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="contact correo courriel e-mail email kontakt mail mailto",
        trigger="@",
        strict_format=r"\w[^@]{0,63}@[^@]{1,250}\.[A-Za-z]{2,24}",
        listed=rf"(?i)\.{_regex_alternation(TOP_LEVEL_DOMAINS)}$",
        excluded=rf"(?i)^{_regex_alternation(ROLE_MAILBOXES)}@",
        is_certain=True,
    ),
    CandidateFinder(
        "ip",
        r"(?<!\d)\d++(?:\.\d++){3}",
        cues="address adresse client from host ip",
        strict_format=rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}",
        is_valid=_is_ip,
        excluded=f"^{_regex_alternation(RESERVED_NETWORKS)}",
        is_certain=True,
    ),
    CandidateFinder(
        "card",
        r"\d(?:[ -]?\d){12,}+",
        cues=_CARD_CUES,
        strict_format=_CARD_FORMAT,
        is_valid=_is_card,
        listed=f"^{_regex_alternation(CARD_ISSUERS)}",
        is_certain=True,
    ),
    CandidateFinder(
        "phone",
        r"\+\d[ ().\d-]+\d",
        cues=PHONE_CUES,
        strict_format=r"\+[1-9]\d{0,2}[ .-]?(?:\(\d{1,4}\))?(?:[ .-]?\d){6,12}",
        is_valid=_is_phone,
        listed=rf"^\+{_regex_alternation(CALLING_CODES)}",
        is_certain=True,
    ),
    # A card number adjacent to other digits, which the greedy pattern above would also consume.
    CandidateFinder(
        "card",
        r"(?<!\d)(?:\d{14,19}+|(?<!\d-)\d{4}([ -])\d{4}\1\d{4}\1\d{4})(?!\d)",
        cues=_CARD_CUES,
        strict_format=_CARD_FORMAT,
        is_valid=_is_card,
        listed=f"^{_regex_alternation(CARD_ISSUERS)}",
    ),
    # A phone number in national format, or one adjacent to other digits.
    CandidateFinder(
        "phone",
        r"(?:\+\d{1,3} )?(?:\(\d{3}\) ?|(?<!\d)\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
        r"|(?<!\d)0\d(?:[ .]\d\d){4}(?!\d)",
        cues=PHONE_CUES,
        strict_format=r"(?:\+\d+ )?(?:\(\d+\) ?\d+[ -]\d+|\d+-\d+-\d+|\d+\.\d+\.\d+)|0[1-9].{12}",
        listed=rf"^\+{_regex_alternation(CALLING_CODES)}",
        excluded=rf"^\(?{_regex_alternation(TOLL_FREE_CODES)}",
    ),
    CandidateFinder(
        "national_id",
        r"(?<![\d-])\d{3}([ -])\d\d\1\d{4}(?!\d)",
        cues="security ssn taxpayer",
        strict_format=r"\d+-\d+-\d+",
        is_valid=_is_social_security_number,
    ),
    CandidateFinder(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+\d|[A-Z]{20})[\w-]{16,}+",
        cues="apikey bearer contraseña key passe passwd password passwort pwd secret token",
        trigger="[0-9]|[A-Z]{20}",
        strict_format=r"(?=.*\d[A-Za-z])(?=.*[A-Za-z]\d)\w{16,128}|A[KS]IA[A-Z\d]{16}",
        listed=f"^{_regex_alternation(KEY_PREFIXES)}",
    ),
    CandidateFinder(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++ \p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll})",
        cues="dear dr frau herr madame mme monsieur mr mrs ms name prof regards señor señora sra",
        trigger=" ",
        listed=f"^{_regex_alternation(GIVEN_NAMES)} ",
        excluded=f" {_regex_alternation(PLACE_WORDS)}$",
    ),
)
KINDS = tuple(dict.fromkeys(finder.kind for finder in FINDERS))
