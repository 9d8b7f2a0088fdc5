"""Synthetic training data for the PII tagger, for use when no labelled data is available.

All names, numbers and keys are generated by filling sentence templates with random characters in
common formats. The examples also include hard negatives such as dates, amounts and versions.
"""

import random
import re
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from sitemart.frames import create_literal_df
from sitemart.llm.pii import FINDINGS_SCHEMA

DEFAULT_EXAMPLE_COUNT = 2000

# Format placeholders: each key expands to one random character, and ``w`` or ``W`` to a random word.
_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "?": string.ascii_lowercase,
    "&": string.ascii_uppercase + string.digits,
    "~": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
_FORMATS = {
    "email": (
        "w@w.w",
        "w.w@w.w",
        "w##@w.w.w",
        "w_w@w-w.w",
        "W.W@w#.w.w",
        "w.##@w#.w.w",
        "w+w@w.w",
    ),
    "ip": (
        "1##.1##.#.##",
        "##.1##.##.1##",
        "1##.##.1##.#",
        "~~~~:~~~:~~~~:~~~~:~~~~:~~:~~~~:~~~~",
    ),
    "card": (
        "#" * 16,
        "#" * 15,
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        *("+# (###) ###-####", "(###) ###-####", "###-###-####", "###.###.####"),
        *("+## ## #### ####", "+##-###-###-####", "+###########"),
    ),
    "iban": ("^^" + "#" * 20, "^^##^^^^" + "#" * 14, "^^## #### #### #### #### ##"),
    "name": ("W W",),
    "secret": (
        "~" * 32,
        "~" * 40,
        "~" * 64,
        "^^^^" + "&" * 16,
        "w_" + "*" * 36,
        "w-" + "*" * 32,
    ),
    "ssn": ("###-##-####",),
}
_HARD_NEGATIVE_FORMATS = (
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "######",
        "########",
        "#.#",
        "#.##",
        "#.#.#",
        "###.##",
    ),
    *(
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##",
        "####-####",
        "##-##",
        "(####)",
        "(w)",
    ),
    *(
        "#,###",
        "##%",
        "+##",
        "w#",
        "^#",
        "w-w",
        "^^-^^",
        "w_w",
        "w.w",
        "w://w.w.w/w",
        "@w",
        "W W",
    ),
)
_CONTEXT_TEMPLATES = (
    *("write to {email}", "e-mail: {email}", "{email}", "from host {ip}", "{ip}"),
    *("paid by card {card}", "{card}", "call {phone}", "tel. {phone}", "{phone}"),
    *("IBAN {iban}", "{iban}", "SSN {ssn}", "{ssn}"),
    *(
        "Mr {name}",
        "Mrs. {name}",
        "Ms {name}",
        "Dr. {name}",
        "Dear {name},",
        "my name is {name}",
    ),
    *(
        'token = "{secret}"',
        "api_key: {secret}",
        "password={secret}",
        "Bearer {secret}",
    ),
    *("secret key {secret}", "{secret}"),
)
# Non-PII text that resembles a PII context or value, so the model cannot rely on either alone.
_DISTRACTOR_TEMPLATES = (
    *(
        "{^? W W}",
        "{^?. W W}",
        "{^??. W W}",
        "{^??? W W},",
        "{W W W}",
        "{^ W W}",
        "{w W W}",
    ),
    *("{????} is {W W}", "is {W W}", "my {w w W W}", "the name {w W W}", "to {W W}"),
    *(
        "write to {w}",
        "e-mail {w}",
        "from host {w}",
        "by card {w}",
        "call {w}",
        "my name is {w}",
    ),
    *(
        "token {w}",
        "password {w}",
        "secret key {w}",
        "{^? ^? ^?}",
        "Is {W W}",
        "{w}. Is {W W}",
    ),
)
_COMMON_WORDS = "the of and to a in is it my for with from on name key card call de la der und".split()


def create_examples_df(
    spark: SparkSession, count: int = DEFAULT_EXAMPLE_COUNT, seed: int = 0
) -> DataFrame:
    """Create a DataFrame with ``count`` rows of synthetic ``text`` and its PII ``spans``."""
    return create_literal_df(
        spark, generate_examples(count, seed), f"text string, spans {FINDINGS_SCHEMA}"
    )


def generate_examples(
    count: int = DEFAULT_EXAMPLE_COUNT, seed: int = 0
) -> Iterator[tuple[str, list[tuple]]]:
    """Yield the (text, spans) rows for ``create_examples_df``."""
    rng = random.Random(seed)
    for _ in range(count):
        text, spans = _random_filler_text(rng), []
        for template in rng.choices(_CONTEXT_TEMPLATES, k=rng.choice((0, 1, 1, 2))):
            prefix, kind, suffix = re.split("[{}]", template)
            value = _fill_format(rng, rng.choice(_FORMATS[kind]))
            spans.append((kind, len(text + prefix), len(text + prefix + value)))
            text += f"{prefix}{value}{suffix} {_random_filler_text(rng)}"
        distractor = re.sub(
            "{(.*?)}",
            lambda match: _fill_format(rng, match[1]),
            rng.choice(_DISTRACTOR_TEMPLATES),
        )
        text += rng.choice((f"{distractor} {_random_filler_text(rng)}", distractor, ""))
        yield text, spans


def _random_filler_text(rng: random.Random) -> str:
    def random_token() -> str:
        word = _random_word(rng)
        common_word = rng.choice(_COMMON_WORDS)
        compound = word + _random_word(rng) + _random_word(rng)
        hard_negative = _fill_format(rng, rng.choice(_HARD_NEGATIVE_FORMATS))
        token = rng.choice(
            (
                word,
                word,
                word,
                compound,
                common_word,
                common_word,
                hard_negative,
                hard_negative,
            )
        )
        cased_token = rng.choices(
            (token, token.capitalize(), token.upper()), (12, 5, 1)
        )[0]
        return cased_token + rng.choices((" ", ", ", ". "), (8, 1, 1))[0]

    return "".join(random_token() for _ in range(rng.randrange(7)))


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 11)))


def _fill_format(rng: random.Random, fmt: str) -> str:
    def expand_symbol(symbol: str) -> str:
        if symbol in "wW":
            return (
                _random_word(rng).capitalize() if symbol == "W" else _random_word(rng)
            )
        return rng.choice(_ALPHABETS.get(symbol, symbol))

    return "".join(map(expand_symbol, fmt))
