"""A small synthetic training set for bootstrapping a PII tagger when no annotated data is available.

All words, names, numbers and keys are randomly generated. Because the words are meaningless, the tagger can only learn
language-independent signals: the shapes of PII, the cues that precede it, and similar-looking values that are not PII.
"""

from __future__ import annotations

import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from apportion.llm.pii_patterns import luhn_sum

# Template placeholders: # is a digit, ~ a word, ^ a capitalized word, % a number up to 255, & a hexadecimal digit and
# ? a letter or digit. Braces mark the span to label.
_PII_TEMPLATES = {
    "email": [
        "{~@~.com}",
        "{~.~@~.org}",
        "{~.##@~#.~.com}",
        "<{~_~@~-~.de}>",
        "email: {^.^@~.co.uk}",
        "{~##@~.net}",
    ],
    "ip": ["{%.%.%.%}", "host {%.%.%.%}:####", "({%.%.%.%})"],
    "card": [
        "{4###############}",
        "{5### #### #### ####}",
        "{4###-####-####-####}",
        "card {3### ###### #####}",
    ],
    "phone": [
        "{+# (###) ###-####}",
        "{+## ## #### ####}",
        "{+#-###-###-####}",
        "{+###########}",
        "{(###) ###-####}",
        "{###-###-####}",
        "call {###.###.####}",
        "Tel: {0## ########}",
        "phone: {0#### ######}",
    ],
    "national_id": ["{###-##-####}", "SSN {###-##-####}", "SSN: {#########}"],
    "secret": [
        'token = "{' + "&" * 40 + '}"',
        'api_key = "{' + "&" * 32 + '}"',
        "secret: {" + "?" * 40 + "}",
        "Bearer {" + "?" * 48 + "}",
        "key={" + "?" * 32 + "}",
        "password: {" + "?" * 10 + "#}",
        'password = "{~##}"',
    ],
    "name": [
        *("Mr. {^}", "Mrs. {^ ^}", "Ms. {^ ^}", "Dr. {^ ^}", "Prof. {^}"),
        *("my name is {^ ^}", "Name: {^ ^}", "Dear {^ ^},"),
    ],
}
_NON_PII_TEMPLATES = [
    *(
        "#",
        "##",
        "###",
        "####",
        "######",
        "########",
        "#.#",
        "##.##",
        "#,###,###",
        "$###.##",
        "## ## ##",
        "#### ####",
    ),
    *(
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##:##",
        "####-####",
        "##-###",
        "(####)",
        "(##)",
        "+#",
        "+##.#",
    ),
    *("version #.#.#", "v#.##", "CC BY-SA #.#", "ISBN ###-#-##-######-#"),
    *("~#", "~##", "#~", "~_~", "~-~", "^ ^", "^ ^ ^ ^ ^"),
    *(
        "https://~.com/~/####",
        "www.~.org",
        "~.~",
        "@~",
        "~ = #",
        '~ = "~"',
        "^: ~",
        "commit " + "&" * 40,
    ),
    *("token ~", "password ~", "secret ~", "key ~", "name ~", "name is ~", "is ^"),
    *("call ~", "phone ~", "card ~", "Dear ~"),
]
_SYLLABLES = [onset + vowel for onset in ["", *"bcdfghlmnprstvw"] for vowel in "aeiouy"]


def generate_seed_examples(spark: SparkSession, count: int = 3000) -> DataFrame:
    """Generate ``count`` lines of ``text`` with their PII ``spans``. The output is deterministic."""
    rng = Random(0)
    return spark.createDataFrame(
        pa.Table.from_pylist([_generate_example(rng) for _ in range(count)])
    )


def _generate_example(rng: Random) -> dict:
    # Vary the formatting: some lines are uppercase, are table rows, or have markup attached to their words.
    apply_case = rng.choices([str, str.upper, str.capitalize], [8, 1, 1])[0]
    prose_separators, markup_separators = [" "] * 8 + [", ", ". "], [
        "!! ",
        "?? ",
        "** ",
        "## ",
        "% ",
        "& ",
        "$ ",
    ]
    separators = rng.choices([prose_separators, [" | "], markup_separators], [8, 1, 1])[
        0
    ]
    text, spans = "", []
    for _ in range(rng.randint(1, 14)):
        if (draw := rng.random()) < 0.1:
            kind = rng.choice(list(_PII_TEMPLATES))
            prefix, value, suffix = (
                _fill_template(rng.choice(_PII_TEMPLATES[kind]), rng)
                .replace("}", "{")
                .split("{")
            )
            if kind == "card":
                value = value[:-1] + str(
                    -luhn_sum("".join(filter(str.isdigit, value[:-1])) + "0") % 10
                )
            spans.append(
                {
                    "kind": kind,
                    "start": len(text + prefix),
                    "end": len(text + prefix + value),
                }
            )
            text += prefix + value + suffix
        elif draw < 0.25:
            text += _fill_template(rng.choice(_NON_PII_TEMPLATES), rng)
        else:
            text += apply_case(
                _fill_template("^" if text[-2:] in ("", ". ") else "~", rng)
            )
        text += rng.choice(separators)
    return {"text": text, "spans": spans}


def _fill_template(template: str, rng: Random) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 2, 3, 4, 6, 12])))

    generators = {
        "#": lambda: rng.choice(string.digits),
        "~": generate_word,
        "^": lambda: rng.choice(string.ascii_uppercase) + generate_word(),
        "%": lambda: str(rng.randrange(256)),
        "&": lambda: rng.choice("0123456789abcdef"),
        "?": lambda: rng.choice(string.ascii_letters + string.digits),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
