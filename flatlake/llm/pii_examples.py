"""Generate tagger training data by inserting synthetic values into real passages, for use without hand labels."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from flatlake.llm.pii_patterns import pattern_spans
from flatlake.llm.tagger import Example, Span

# Formats for each PII kind. # is a digit, * a hex digit, O an octet, W a word, N a username and T a domain suffix.
PII_TEMPLATES = {
    "email": (
        "N@W.T",
        "N@W.W.T",
        "N@W#.W.T",
        "N@W-W.T",
        "N [at] W [dot] T",
        "N(at)W.T",
        "N[at]W.T",
    ),
    "ip": (
        "O.O.O.O",
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "****:****:****:****:****:****:****:****",
        "2###:***:****::****:***",
    ),
    "card": (
        "################",
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "+##-###-#######",
        "(###) ###-####",
        "###-###-####",
        "0## #### ####",
    ),
}

# Negative examples: values with digits and symbols that are not PII.
NON_PII_TEMPLATES = (
    "#",
    "O",
    "19##",
    "######",
    "20##-##-##",
    "##/##/20##",
    "##:##:##",
    "19##-20##",
    "#.#.",
    "v#.##.#",
    "$#,###.##",
    "#,###,###",
    "##.#%",
    "(20##)",
    "[##]",
    "+#",
    "@W",
    "W.T",
    "https://W.T/W/###",
    'W = "' + "*" * 40 + '"',
    "*" * 32,
)

DOMAIN_SUFFIXES = ("com", "org", "net", "edu", "io", "de", "fr", "co.uk")
USERNAME_TEMPLATES = ("W", "W.W", "W_W", "W##", "W.##", "W+W")
DELIMITER_PAIRS = (
    "  ",
    "  ",
    "  ",
    "  ",
    " . ",
    " , ",
    "\n\n",
    " \n",
    "\n ",
    "<>",
    '""',
    " !! ",
)


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` short texts with labelled spans, each with a synthetic value between words from ``passages``.

    Any PII that the regex patterns match in the surrounding words is also labelled.
    """
    rng = random.Random(seed)
    words = [word for passage in passages for word in passage.split(" ")] or [
        _fill_template("W", rng) for _ in range(500)
    ]
    examples = []
    for _ in range(count):
        kind = rng.choice([*PII_TEMPLATES, None, None])
        value = _fill_template(
            rng.choice(PII_TEMPLATES[kind] if kind else NON_PII_TEMPLATES), rng
        )
        insert_index = rng.randrange(len(words))
        delimiters = rng.choice(DELIMITER_PAIRS)
        prefix = (
            " ".join(words[max(0, insert_index - rng.randint(1, 5)) : insert_index])
            + delimiters[0]
        )
        suffix = delimiters[1:] + " ".join(
            words[insert_index : insert_index + rng.randint(1, 5)]
        )
        text = prefix + (value.upper() if rng.random() < 0.05 else value) + suffix
        start, end = len(prefix), len(prefix) + len(value)
        context_spans = [
            span
            for span in pattern_spans(text)
            if span.end <= start or span.start >= end
        ]
        examples.append(
            (text, [*context_spans, Span(kind, start, end)] if kind else context_spans)
        )
    return examples


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "*": lambda: rng.choice("0123456789abcdef"),
        "O": lambda: str(rng.randrange(256)),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))),
        "N": lambda: _fill_template(rng.choice(USERNAME_TEMPLATES), rng),
        "T": lambda: rng.choice(DOMAIN_SUFFIXES),
    }
    return re.sub("[#*OWNT]", lambda match: generators[match[0]](), template)
