"""Generate synthetic texts with labeled PII spans, for training when no annotations are available.

All values are random. Hard negatives, such as order numbers and checksums, are mixed in so that
the model has to learn from context and check digits.
"""

import random
import string

from tallyard.llm.pii_spans import CONTEXT_KEYWORDS, Span, iban_remainder, passes_luhn

# Template placeholders: # digit, % hex digit, ^ uppercase letter, * alphanumeric, ~ random word.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}
# For each kind: (standalone templates, templates that require a preceding context keyword).
_VALUE_TEMPLATES = {
    "email": (
        ("~.~ [at] ~ [dot] com", "~##(at)~.org", "~ @ ~.net"),
        ("~ at ~ dot com",),
    ),
    "ip": ((":".join(["%%%%"] * 8), "2001:db8::%%%%:%%%", "fe80::%%%:%%%%:%%%%"), ()),
    "card": (
        ("4" + "#" * 15, "5###.####.####.####", "4### #### #### ####"),
        ("4" + "#" * 12,),
    ),
    "phone": (
        (
            "(###) ###-####",
            "+1 (###) ###-####",
            "###-###-####",
            "+## ### ### ####",
            "+## ## #######",
        ),
        (
            "0## ### ####",
            "0# ## ## ## ##",
            "0###/######",
            "#" * 10,
            "###.###.####",
            "### ### ####",
        ),
    ),
    "national_id": (("###-##-####",), ("#" * 9, "#" * 11, "### ## ####")),
    "iban": (
        ("DE00" + "#" * 18, "GB00 ^^^^ #### #### #### ##", "ES00" + " ####" * 5),
        (),
    ),
    "birth_date": ((), ("19##-0#-1#", "1#.0#.19##", "#/2#/19##")),
    "secret": (
        (
            "AKIA^^#^^^^#^^^^^#^^",
            "AKIA" + "^" * 16,
            "sk_live_#" + "*" * 23,
            "ghp_#" + "*" * 35,
        ),
        ("%" * 16, "%" * 32, "%" * 40, "#" + "*" * 27, "^~##", "*****#****"),
    ),
    "address": (("### ^~ Street", "## ^~ ^~ Road", "#### ^~ Ave"), ("# ^~ Way",)),
    "name": ((), ("^~ ^~",)),
}
_NON_PII_TEMPLATES = (
    *(template for _, templates in _VALUE_TEMPLATES.values() for template in templates),
    *("#" * length for length in (12, 14, 16, 19)),
    *(" ".join(["#" * length] * 8) for length in (2, 3, 4)),
    "978-#-##-######-#",
    "0#:##:##",
    ":".join(["%%"] * 6),
    "0.#########",
    "20##-0#-1# 0#:##",
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "~/~/20##/~-~-~",
    "~_~_~_~_v#",
    "^^## #### #### ####",
    "~ at ~.~ dot ~",
)
_CONNECTORS = (
    " ",
    " ",
    ": ",
    " is ",
    " number ",
    ". ",
    ' = "',
    "=",
    "=",
    " on ",
    " me at ",
)


def generate_examples(count: int = 4000, seed: int = 0) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` texts with their PII spans. Output is deterministic for a given seed."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def _generate_example(rng):
    text, spans = _fill_template("~ " * 9, rng), []
    for _ in range(3):
        text += _fill_template("~ " * rng.choice((0, 0, 3, 8, 8)), rng)
        if rng.random() < 0.5:
            kind = rng.choice([*_VALUE_TEMPLATES, "phone", "card", "card", "secret"])
            standalone, contextual = _VALUE_TEMPLATES[kind]
            template = rng.choice(standalone + contextual)
            needs_keyword = template in contextual
            value = _generate_valid_value(kind, template, rng)
        else:
            kind = "harmless"
            needs_keyword = False
            value = _fill_template(rng.choice(_NON_PII_TEMPLATES), rng)
        if needs_keyword or rng.random() < 0.4:
            keyword = rng.choice(CONTEXT_KEYWORDS[kind].split())
            text += rng.choice((keyword, keyword.title())) + rng.choice(_CONNECTORS)
        if kind != "harmless":
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + rng.choice((" ", " ", ". ", ", ", "\n"))
    return text, spans


def _fill_template(template, rng):
    def expand_symbol(symbol):
        if symbol == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        return rng.choice(_PLACEHOLDER_ALPHABETS.get(symbol, symbol))

    return "".join(map(expand_symbol, template))


def _generate_valid_value(kind, template, rng):
    value = _fill_template(template, rng)
    while kind == "card" and not passes_luhn(list(filter(str.isdigit, value))):
        value = _fill_template(template, rng)
    if kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    return value
