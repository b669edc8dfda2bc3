"""Spark SQL expressions that extract candidate PII spans and their features from text.

The patterns run in linear time and constant stack space on any input: quantifiers are possessive or
bounded, and a match is only attempted at the start of a run of its leading characters.
"""

from typing import NamedTuple

from dockledger.functions.text import sql_text
from dockledger.llm.expressions import let, prefix_scan_sql

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

_CONTEXT_CHARACTERS = 40
_LONG_SPAN_LENGTH = 320


class CandidateGenerator(NamedTuple):
    """Rule that extracts the leftmost matches of ``pattern`` from texts satisfying ``guard``.

    A match that satisfies ``certain`` is treated as PII regardless of the model score.
    """

    kind: str
    guard: str
    pattern: str
    certain: str = "false"


def _digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]+', '')"


def _passes_luhn(value: str) -> str:
    digit = "ascii(substring(_digits, -_at, 1)) - 48"
    term = f"if(_at % 2 = 1, {digit}, array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[{digit}])"
    checksum = (
        f"aggregate(sequence(1, length(_digits)), 0, (_sum, _at) -> _sum + {term})"
    )
    return let(
        "_digits",
        _digits(value),
        f"length(_digits) BETWEEN 12 AND 19 AND {checksum} % 10 = 0",
    )


def _passes_mod_97(value: str) -> str:
    chars = (
        f"regexp_extract_all(substring({value}, 5) || left({value}, 4), '[0-9A-Z]', 0)"
    )
    step = "if(_symbol < 'A', _rest * 10 - 48, _rest * 100 - 55) + ascii(_symbol)"
    return f"aggregate({chars}, 0, (_rest, _symbol) -> ({step}) % 97) = 1"


def _has_valid_octets(value: str) -> str:
    return f"forall(split({value}, '[.]'), _part -> coalesce(try_cast(_part AS INT), 256) <= 255)"


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_UNICODE_EMAIL_LOCAL_CHAR = r"[\p{L}0-9._%+'-]"
_AT_PATTERN = r"(?: ?[\[({<](?i:at)[\])}>] ?| ?@ ?| (?i:at) )"
_DOT_PATTERN = r"(?: ?[\[({<](?i:dot)[\])}>] ?| (?i:dot) |\.)"
_HEX_CHAR = "[0-9A-Fa-f]"
_SECRET_CHAR = "[0-9A-Za-z_+/-]"

# Guards can reference ``text`` and ``digits`` (the number of digits in the text).
GENERATORS = (
    CandidateGenerator(
        "email",
        "contains(text, '@')",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "ip",
        "digits >= 4",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _has_valid_octets("value"),
    ),
    CandidateGenerator(
        "card", "digits >= 12", r"[0-9](?:[ -]?[0-9])++", _passes_luhn("value")
    ),
    CandidateGenerator(
        "phone",
        "digits >= 9",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_digits('value')}) BETWEEN 9 AND 15",
    ),
    CandidateGenerator(
        "email",
        f"text RLIKE {sql_text(_AT_PATTERN)}",
        rf"(?<!{_UNICODE_EMAIL_LOCAL_CHAR}){_UNICODE_EMAIL_LOCAL_CHAR}{{1,64}}+{_AT_PATTERN}"
        rf"(?:[\p{{L}}0-9-]{{1,63}}+{_DOT_PATTERN}){{1,4}}\p{{L}}{{2,24}}+",
    ),
    CandidateGenerator(
        "ip",
        "contains(text, ':')",
        rf"(?<![0-9A-Za-z:]){_HEX_CHAR}{{0,4}}+(?::{_HEX_CHAR}{{0,4}}+){{2,7}}(?![0-9A-Za-z:])",
    ),
    CandidateGenerator(
        "card",
        "digits >= 12",
        r"(?<![0-9])(?:[0-9]{12,19}|[0-9]{4}([ ./-])[0-9]{4,6}(?:\1[0-9]{4,5}){1,2})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        "digits >= 7",
        r"(?=[+(0-9])(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{1,5}\)[ .-]?)?"
        r"[0-9]{1,12}+(?:(?! [0-9]++\.[0-9])(?: / |[ ./-])[0-9]{2,8}+(?![0-9])){0,4}(?![0-9])",
    ),
    CandidateGenerator(
        "ssn", "digits >= 9", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban",
        "digits >= 10",
        r"[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9]{1,3})?(?![0-9A-Za-z])",
    ),
    CandidateGenerator(
        "secret",
        "digits >= 1",
        rf"(?<!{_SECRET_CHAR})(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z]){_SECRET_CHAR}{{16,}}+={{0,2}}",
    ),
)

# Context keywords that indicate each kind of PII, followed by those that indicate a non-PII number.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach|correo|courriel",
    "ip": "ip|ipv[46]|address|host|server|client|login",
    "card": "card|visa|mastercard|amex|credit|karte|carte|tarjeta",
    "phone": "phone|tel|tél|telefon|teléfono|call|mobile|cell|fax|whatsapp|reach",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "secret": "token|secret|passwor[dt]|passwd|bearer|(?:api|access|private).?key",
}
_NON_PII_KEYWORDS = (
    "order|invoice|isbn|version|build|serial|tracking|sku|ref|total|price|ticket|doi|"
    "commit|checksum"
)

# Access key prefixes used by well-known services.
_SECRET_PREFIXES = "AKIA|AIza|gh[opsu]_|sk_live_|xox[abp]-"

# The most common top-level domains in email addresses.
_COMMON_DOMAINS = "com|org|net|edu|gov|info|io|co|uk|de|fr|es|eu"


def _rlike_sql(value: str, pattern: str) -> str:
    return f"{value} RLIKE {sql_text(pattern)}"


def _preceded_by_keyword_sql(keywords: str) -> str:
    return _rlike_sql("span.before", rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})")


def _adjacent_to_sql(before: str, after: str) -> str:
    conditions = _rlike_sql("right(span.before, 2)", rf"{before}\z"), _rlike_sql(
        "span.after", f"^{after}"
    )
    return " OR ".join(conditions)


def _regexp_count_sql(pattern: str) -> str:
    return f"regexp_count(span.value, {sql_text(pattern)})"


_KIND_KEYWORD_CASES = " ".join(
    f"WHEN {KINDS.index(kind)} THEN {_preceded_by_keyword_sql(_CONTEXT_KEYWORDS[kind])}"
    for kind in KINDS
)

# Integer and boolean features of the candidate ``span``.
FEATURES = {
    **{f"is_{kind}": f"span.kind = {index}" for index, kind in enumerate(KINDS)},
    "length": f"least(span.end - span.start, {_LONG_SPAN_LENGTH})",
    "digits": _regexp_count_sql("[0-9]"),
    "digit_groups": _regexp_count_sql("[0-9]+"),
    "spaces": _regexp_count_sql(" "),
    "dots": _regexp_count_sql("[.]"),
    "dashes": _regexp_count_sql("-"),
    "colons": _regexp_count_sql(":"),
    "brackets": _regexp_count_sql(r"[\[({<]"),
    "has_at_sign": "contains(span.value, '@')",
    "spells_dot": _rlike_sql("span.value", r"(?i)\Wdot\W"),
    "common_domain": _rlike_sql("span.value", rf"(?i)\W(?:{_COMMON_DOMAINS})$"),
    "has_double_colon": "contains(span.value, '::')",
    "starts_with_plus": "startswith(span.value, '+')",
    "starts_with_zero": _rlike_sql("span.value", r"^\(?0"),
    "starts_like_card": _rlike_sql("span.value", "^[3-6]"),
    "ends_like_phone": _rlike_sql(
        "span.value", r"[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$"
    ),
    "looks_like_date": _rlike_sql(
        "span.value", r"^(?:19|20)[0-9]{2}[ ./-]|[./-](?:19|20)[0-9]{2}$"
    ),
    "starts_like_key": _rlike_sql("span.value", f"^(?:{_SECRET_PREFIXES})"),
    "passes_check": (
        f"CASE span.kind WHEN {KINDS.index('card')} THEN {_passes_luhn('span.value')} "
        f"WHEN {KINDS.index('iban')} THEN {_passes_mod_97('span.value')} ELSE false END"
    ),
    "inside_word": _adjacent_to_sql(r"[\p{L}_]", r"[\p{L}_]"),
    "inside_number": _adjacent_to_sql(r"[0-9][.,/-]", r"[.,/-][0-9]"),
    "own_cue": f"CASE span.kind {_KIND_KEYWORD_CASES} END",
    "named_as_secret": _rlike_sql(
        "span.before", rf"(?i)(?:{_CONTEXT_KEYWORDS['secret']})(?: is)?\W+\z"
    ),
    "harmless_cue": _preceded_by_keyword_sql(_NON_PII_KEYWORDS),
}

# Length bounds for candidates not accepted by rule. Secrets and emails have no upper bound: keys
# can be any length, and an obfuscated email address can be longer than any plain one.
_IS_PLAUSIBLE_SQL = f"""span.certain OR span.end - span.start >= 6 AND (
    span.kind IN ({KINDS.index("secret")}, {KINDS.index("email")})
    OR span.end - span.start <= {_LONG_SPAN_LENGTH})"""


def candidates(text: str) -> str:
    """Return SQL for all candidate spans in a non-null ``text``. Spans may overlap.

    Each span has ``start``, ``end``, a ``kind`` index, a ``certain`` flag, the matched ``value``,
    and ``before`` and ``after`` context, truncated at adjacent matches from the same generator.
    """
    spans = f"filter(concat({', '.join(map(_candidate_spans_sql, GENERATORS))}), span -> {_IS_PLAUSIBLE_SQL})"
    return let("text", text, let("digits", "regexp_count(text, '[0-9]')", spans))


def feature_array_sql() -> str:
    """Return SQL for the :data:`FEATURES` of the candidate ``span`` as an integer array."""
    return f"array({', '.join(f'int({feature})' for feature in FEATURES.values())})"


def _candidate_spans_sql(generator: CandidateGenerator) -> str:
    """Return SQL for one generator's spans, with offsets from cumulative match and gap lengths."""
    pattern = sql_text(generator.pattern)
    end_offsets = prefix_scan_sql(
        "transform(found, (value, n) -> length(gaps[n]) + length(value))", "{} + {}"
    )
    spans = f"""transform(found, (value, n) -> struct(
        ends[n] - length(value) AS start, ends[n] AS end, {KINDS.index(generator.kind)} AS kind,
        {generator.certain} AS certain, value AS value,
        right(gaps[n], {_CONTEXT_CHARACTERS}) AS before, left(gaps[n + 1], 2) AS after))"""
    spans_with_offsets = let(
        "gaps", f"split(text, {pattern})", let("ends", end_offsets, spans)
    )
    matches = f"if({generator.guard}, regexp_extract_all(text, {pattern}, 0), array())"
    return let("found", matches, f"if(size(found) > 0, {spans_with_offsets}, array())")
