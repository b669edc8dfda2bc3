"""Synthetic sentences with labelled PII, used for training until annotated text is available.

In a format template, ``#`` is a digit, ``N`` a digit from 2 to 9, ``H`` a hexadecimal digit, ``~``
a lowercase letter and ``^`` an uppercase letter. ``L`` is a valid Luhn check digit, ``!`` an
invalid one, and ``??`` the check digits of an IBAN.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.llm.expressions import literal_table

# Format templates for each kind of PII. Those under None are negative examples that resemble PII.
_FORMATS = {
    "email": (
        "~~~~~ [at] ~~~~~~ [dot] com|~~~.~~~~(at)~~~~~(dot)org|~~~~## at ~~~~~~ dot net|"
        "~~~~ AT ~~~~~ DOT de|~~~~~~ @ ~~~~~.com|~~~[at]~~~~.~~~~.fr|~~é~~@~~ü~~.~~|"
        "~~~~{at}~~~~~~~.~~~|~~~~.~~~~~~ at ~~~~ dot ~~~~~ dot edu|~'~~~~@~~~~~.org"
    ),
    "ip": (
        "2001:HHH:HHHH:HHHH:HHHH:HHHH:HHH:HHHH|2a0#:HHHH:HH::HHH|fe80::HHHH:HHHH:HHHH:HHHH|"
        "260#:HHH::H|2001:db8:HHHH::HHHH:HHH:HHHH"
    ),
    "card": (
        "4##############L|5### #### #### ###L|4###-####-####-###L|37## ###### ####L|"
        "4###.####.####.###L|6011###########L|5###/####/####/###L|4###########L"
    ),
    "phone": (
        "(N##) N##-####|N##-N##-####|N##.N##.####|N## N## ####|1-8##-N##-####|+1 (N##) N##-####|"
        "0N## #######|0N# / #######|0N ## ## ## ##|0N# #### ####|(0N#) #### ####|+N# N## #######|"
        "+N##########|0N##/######|+N# # ## ## ## ##"
    ),
    "ssn": "N##-##-####|N## ## ####|###-##-####",
    "iban": (
        "DE?? #### #### #### #### ##|DE??##################|FR?? #### #### #### #### #### ###|"
        "ES??####################|GB?? WEST #### #### #### ##|BE?? #### #### ####"
    ),
    "secret": (
        "AKIA^^N^^^^N^^^^^N^^|ghp_~^~#^^~~#~^~^#~~^^~#~^~~#^~^~~#^~^~~|"
        "sk_live_#~^~~^#^~~^~#~^^~#~^~~^#|xoxb-N#N#N#N#N#N-~^~#^~~^#~^^~#~^~~#^~^~^"
    ),
    None: (
        "20##-0N-1#|1#.0N.20##|0N/2#/19##|19##-20##|1#:##:##|#.##.####|N#.#.#####.####|N##.###.###|"
        "N ### ### ###|N######|N########|N#########|1###########!|N##############!|"
        "N####.##|#.########|## ## ## ##|N### N### N##!|#####-####|N## N##|#### #### #### ###!|"
        "HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH|HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH|"
        "~~0#########~|H~4##############L~H|HHHHHHHHHHHHHHHHHH|~#########~#|AB##############|"
        "XY##WXYZ####QRST|~~~~ at ~~~~~.~~~~~|~~~~~ at ~~~~~~.com|~~~ at ~~~~.txt|add::face|"
        "N##.N##.N##.N##|20##-0N-1# 1#:##:##|###-###|###-##-####-###|0########~~H|"
        "978-#-###-#####-!|+#.####|+N##.##|+N#################!|~~~~-~~-~~~~~~-~~~~-20##|"
        "~~~/~~~~~/~~~~~~_~N/~~~~|^~~~~^~~~~~N^~~~~~~|~^~#^^~~#~^~^#~~^^~#~^~~#^~^"
    ),
}

# Plain digit sequences and random strings count as PII only when preceded by a context keyword.
_CONTEXT_DEPENDENT_FORMATS = {
    "phone": "N##N######|N##-####|0N#########",
    "ssn": "N########",
    "secret": (
        "HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH|HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH|"
        "^~#~~^#~^^~#~~^#|~^~#^^~~#~^~^#~~^^~#~^~~#^~^|^~#~/^^~#~+~^#~~^^~#~^=="
    ),
}

# Keyword prefixes for each kind of PII. Those under None precede negative examples.
_KEYWORD_PREFIXES = {
    "email": "Email: |write to |you can contact |correo |send mail to ",
    "ip": "IP |the client at |login from |server address: ",
    "card": "Card: |paid by Visa |credit card number |carte ",
    "phone": "Phone: |call me on |Tel. |mobile |you can reach us at |Fax |my cell is ",
    "ssn": "SSN: |social security number |the taxpayer number is ",
    "iban": "IBAN |to the account |Konto: |bank details: ",
    "secret": 'token: |API_KEY=|password = "|Authorization: Bearer |the secret is ',
    None: (
        "Order |invoice no. |ISBN |version |serial number: |tracking |Ref: |a total of |ticket #|"
        "commit |checksum: |the secret of it, see "
    ),
}

# Values that fail validation are not PII, even after a keyword prefix.
_HARD_NEGATIVE_FORMATS = {
    "ip": "N##.3##.N##.N##|1#:##:##",
    "card": "4##############!|20##-0N-1#",
}

_NEUTRAL_PREFIXES = (
    '|~~~~ ~~ ~~~~~~ |~~~~~, |~~~~~~. |~~~~\n|~~~ (|~~~~: |~~~~~=|~~~~~ = "'
)
_SUFFIXES = '| ~~~~ ~~~|. ~~~~~|, ~~~|\n~~~~|) ~~|.|" ~~~| N####################| 1##.1##.1##.1## ~~'

# The uppercase alphabet omits L, which would be mistaken for the Luhn check digit placeholder.
_FILL_TEMPLATE_SQL = """
    array_join(transform(split({0}, ''), (symbol, place) -> coalesce(
        transform(
            array(try_element_at(map(
                '#', '0123456789', 'N', '23456789', 'H', '0123456789abcdef',
                '~', 'abcdefghijklmnopqrstuvwxyz', '^', 'ABCDEFGHIJKMNOPQRSTUVWXYZ'), symbol)),
            choices -> substring(choices, pmod(hash(id, '{0}', place), length(choices)) + 1, 1))[0],
        symbol)), '')
"""
_LUHN_CHECK_DIGIT_SQL = """
    pmod(-aggregate(
        transform(reverse(regexp_extract_all(value, '[0-9]', 0)), (digit, place) ->
            if(place % 2 = 0, array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(digit)], int(digit))),
        0, (total, term) -> total + term), 10)
"""
_IBAN_CHECK_DIGITS_SQL = """
    98 - aggregate(
        regexp_extract_all(substring(value, 5) || left(value, 2) || '00', '[0-9A-Z]', 0), 0,
        (rest, symbol) -> (if(symbol < 'A', rest * 10 - 48, rest * 100 - 55) + ascii(symbol)) % 97)
"""


def generate_labelled_examples(
    spark: SparkSession, rows_per_format: int = 40
) -> DataFrame:
    """Generate ``rows_per_format`` rows of ``text`` and ``spans`` per format and prefix type."""
    cases = [
        {
            "kind": kind,
            "format": template,
            "leads": prefixes.split("|"),
            "plain": prefixes == _NEUTRAL_PREFIXES,
        }
        for formats, extra_prefixes in (
            (_FORMATS, [_NEUTRAL_PREFIXES]),
            (_CONTEXT_DEPENDENT_FORMATS, []),
        )
        for kind, templates in formats.items()
        for template in templates.split("|")
        for prefixes in (_KEYWORD_PREFIXES[kind], *extra_prefixes)
    ]
    cases += [
        {
            "kind": None,
            "format": template,
            "leads": _KEYWORD_PREFIXES[kind].split("|"),
            "plain": False,
        }
        for kind, templates in _HARD_NEGATIVE_FORMATS.items()
        for template in templates.split("|")
    ]
    schema = "kind: string, format: string, leads: array<string>, plain: boolean"
    span = "struct(kind, length(lead) AS start, length(lead || value) AS end)"
    return (
        literal_table(spark, cases, schema)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(rows_per_format))))
        .withColumns(
            {
                "id": F.xxhash64("format", "plain", "copy"),
                "tails": F.lit(_SUFFIXES.split("|")),
            }
        )
        .withColumn("lead", F.expr("leads[pmod(hash(id, 'lead'), size(leads))]"))
        .withColumn("tail", F.expr("tails[pmod(hash(id, 'tail'), size(tails))]"))
        .withColumn(
            "lead", F.expr(f"if(plain, {_FILL_TEMPLATE_SQL.format('lead')}, lead)")
        )
        .withColumn("value", F.expr(_FILL_TEMPLATE_SQL.format("format")))
        .withColumn(
            "value", F.expr(f"replace(value, 'L', string({_LUHN_CHECK_DIGIT_SQL}))")
        )
        .withColumn(
            "value",
            F.expr(f"replace(value, '!', string(({_LUHN_CHECK_DIGIT_SQL} + 3) % 10))"),
        )
        .withColumn(
            "value",
            F.expr(
                f"replace(value, '??', lpad(string({_IBAN_CHECK_DIGITS_SQL}), 2, '0'))"
            ),
        )
        .selectExpr(
            f"lead || value || {_FILL_TEMPLATE_SQL.format('tail')} AS text",
            f"if(kind IS NULL, array(), array({span})) AS spans",
        )
    )
